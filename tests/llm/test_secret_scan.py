import random
import string

from sales_star.llm.secret_scan import scan_secrets

# All credentials below are made up for the test.
RANDOM = "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=40))
LETTERS = "".join(random.Random(3).choices(string.ascii_letters, k=20))


def test_patterns_and_random_strings(spark):
    cases = {
        "API_KEY = 'abcdefABCDEF': x": [("assign", 0, 23)],
        "password:short token:  aaaaaaaaaaaa": [("assign", 15, 35)],
        "éé AKIAABCDEFGHIJKLMN AKIA1234": [("access", 3, 21)],
        "sha d41d8cd98f00b204 e9": [("hex", 4, 20)],
        f"key {RANDOM} end": [("random", 4, 44)],
        # Upper-case digests, identifiers, numbers and long words are not random strings.
        "D41D8CD98F00B204E9800998ECF8427E 123E4567-E89B-12D3-A456-426614174000": [],
        "1234-5678-9012-3456-7890 internationalization_of_words2024_and_numbers2025": [],
        f"key {LETTERS} end": [("random", 4, 24)],
        "getElementsByClassName Donaudampfschifffahrtsgesellschaft ====================": [],
        "": [],
    }
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "doc_id long, text string")
    found = {r["text"]: r for r in scan_secrets(docs).collect()}
    for text, spans in cases.items():
        assert [(s["kind"], s["start"], s["end"]) for s in found[text]["spans"]] == spans
        assert (found[text]["clean_text"] == text) == (not spans)
    assert found[f"key {RANDOM} end"]["clean_text"] == "key [secret] end"


def test_overlapping_spans_are_replaced_once(spark):
    text = "secret=0123456789abcdef0123 next"
    row = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["kind"], s["start"]) for s in row["spans"]] == [("assign", 0), ("hex", 7)] and row["clean_text"] == "[secret] next"


def test_odd_rows_and_other_columns_stay(odd_docs, no_docs):
    found = scan_secrets(odd_docs)
    assert found.columns == [c for c in odd_docs.columns if c not in ("spans", "clean_text")] + ["spans", "clean_text"]
    assert found.where("size(spans) = 0 and clean_text <=> text").count() == odd_docs.count()
    assert scan_secrets(no_docs).count() == 0
