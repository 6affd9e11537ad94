import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from sales_star.llm.packing import pack_documents, place


def test_every_token_has_one_place_and_nothing_is_padded(spark, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(odd_docs, capacity=2048).toPandas()
    for doc_id, text in odd_docs.where("doc_id in (1, 3, 4, 5, 6, 7)").select("doc_id", "text").collect():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        own, at = pieces[pieces["doc_id"] == doc_id].sort_values("start"), 0
        for piece in own.itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, sequence in pieces.groupby("sequence_id"):
        sequence, size = sequence.sort_values("offset"), int(sequence["length"].sum())
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert size <= 2048 and size & (size - 1) == 0
    assert pack_documents(no_docs).count() == 0


def test_documents_go_whole_to_the_cheapest_sequence_with_room():
    assert place(np.array([4, 3, 3, 2, 2, 2]), 8, 1.0, 1.0) == [(0, 0, 4, 0, 0), (1, 0, 3, 1, 0), (2, 0, 3, 1, 3), (3, 0, 2, 0, 4), (4, 0, 2, 1, 6), (5, 0, 2, 0, 6)]
