import base64
import hashlib
import os

import pytest

from fleetstream.llm.byte_pair_codec import Encoder, document_token_digests, read_ranks
from fleetstream.llm.token_counts import SPLIT, document_token_counts

TEXTS = [None, "", " ", "  ", "a  b", " a ", "\n\n x", "x\n y\n\nz", "a<|endoftext|> b <|endoftext|>", "it's  we'll\t\tgo ", "\x1c a\x1c b", "é ñ 漢字 😀", "a\x85 b\r\n  b", "unbelievable " * 4000, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "a b", 2), (4, TEXTS[4], 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def text_of(row):
    return "a b" if row.doc_id is None else TEXTS[row.doc_id] or ""


def test_counts_equal_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = document_token_counts(docs).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        n = len(own.encode(text_of(r), add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text_of(r).encode()), n, n > 512)


def test_ids_equal_the_tiktoken_library_and_decode_exactly(docs):
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    own = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    for r in document_token_digests(docs).collect():
        ids = own.encode_ordinary(text_of(r))
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text_of(r).encode()).hexdigest()


def test_perfect_hash_is_minimal_and_exact():
    whole = Encoder(read_ranks()).whole
    assert sorted(whole.slots) == list(range(whole.size))
    assert all(whole.find(k) == n for n, k in enumerate(whole.keys[:2000])) and whole.find(b"no such token here") is None


def test_empty_table(docs):
    assert document_token_counts(docs.limit(0)).collect() == document_token_digests(docs.limit(0)).collect() == []
