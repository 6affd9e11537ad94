import os

from hypothesis import given, settings
from hypothesis import strategies as st

from sales_star.llm.edited_counts import PretokenCounter, TokenTree, count_after_edits, mask_personal_data
from sales_star.llm.secret_scan import load_vocabulary

texts = st.text(st.sampled_from("ab'stl 1\n\t.-é中"), max_size=150)


@settings(max_examples=300, deadline=None)
@given(texts, st.lists(st.tuples(st.integers(0, 150), st.integers(0, 20), texts), max_size=4))
def test_sums_after_edits_equal_a_new_count(text, edits):
    encoding = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tree = TokenTree(text, PretokenCounter(encoding))
    for start, size, new in edits:
        start = min(start, len(text))
        end = min(start + size, len(text))
        tree.replace(start, end, new)
        text = text[:start] + new + text[end:]
    assert "".join(part for leaf in tree.leaves for part in leaf) == text
    assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoding.encode_ordinary(text)))


def test_counts_a_long_text_by_encoding_little_of_it_again(spark, odd_docs, no_docs):
    # The address and the phone number are made up for the test.
    text = "many plain words " * 5000 + "write to someone@example.com or +49 123 4567890 now " + "and more words " * 5000
    encoding = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    row = count_after_edits(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    edited = text
    for start, end, new in reversed(mask_personal_data(text)):
        edited = edited[:start] + new + edited[end:]
    assert "[email]" in edited and "[phone]" in edited
    assert (row["n_tokens"], row["n_edits"], row["edited_tokens"]) == (len(encoding.encode_ordinary(text)), 2, len(encoding.encode_ordinary(edited)))
    assert row["encoded_chars"] < 2000
    assert count_after_edits(odd_docs).count() == odd_docs.count() and count_after_edits(no_docs).count() == 0
