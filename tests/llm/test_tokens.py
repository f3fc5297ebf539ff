"""Token counts and byte-level encoding against the libraries that define them."""
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlab.llm import byte_bpe
from flowlab.llm.token_counts import TokenCounter, symbols_after_merges, token_count


def random_texts(n: int) -> list[str]:
    """Made-up texts full of word ends, contractions and letters outside ASCII."""
    choose = random.Random(5)
    pieces = ["the", "ing", " ", "  ", "\n", "'s", "'S", "'re", "é", "É", "ß", "12", "½", ".", "!?", "\t", "<|", "|>", "日本", "😀", "é"]
    return ["".join(choose.choices(pieces, k=choose.randint(1, 40))) for _ in range(n)]


def test_lowest_rank_merges_first_and_leftmost_of_equals():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("x", "x"): 3}
    assert symbols_after_merges(list("abc"), ranks) == 1
    assert symbols_after_merges(list("ab"), ranks) == 1
    assert symbols_after_merges(list("xxx"), ranks) == 2
    assert symbols_after_merges(["q"], ranks) == 1


def test_counts_equal_the_tokenizer(tokenizer_dir, spark, odd_documents):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    texts = random_texts(500)
    assert [counter.count(t) for t in texts] == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    counted = odd_documents.select("text", token_count(spark, F.col("text"), path).alias("n")).collect()
    assert all(r.n == len(library.encode(r.text or "", add_special_tokens=False)) for r in counted)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def test_ids_equal_the_library(library):
    encoding, ranks = library
    encoder = byte_bpe.ByteEncoder(ranks)
    for text in random_texts(500):
        assert encoder.encode(text).tolist() == encoding.encode_ordinary(text)


def test_steps_back_where_the_longest_token_leads_nowhere():
    # a vocabulary made up so that "abc" can't start with its longest token "ab"
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 256, b"ab": 257, b"bcd": 258}
    encoder = byte_bpe.ByteEncoder(ranks)
    assert encoder.encode_piece(b"abc") == [ord("a"), 256]
    assert encoder.encode_piece(b"abcd") == [ord("a"), 258]
    assert encoder.encode_piece(b"abab") == [257, 257]


def test_decoding_gives_every_text_back(library, tokenizer_dir, spark, odd_documents):
    encoding, _ = library
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    rows = (odd_documents.select("text", byte_bpe.encode(spark, F.col("text"), path).alias("ids"))
            .select("*", byte_bpe.decode(spark, F.col("ids"), path).alias("back")).collect())
    for r in rows:
        assert r.ids == encoding.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
    assert odd_documents.limit(0).select(byte_bpe.encode(spark, F.col("text"), path)).collect() == []


def test_round_trip_gives_ids_and_text_in_one_pass(library, tokenizer_dir, spark, odd_documents):
    encoding, _ = library
    tokens = byte_bpe.round_trip(spark, F.col("text"), f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    for r in odd_documents.select("text", tokens.alias("tokens")).select("text", "tokens.*").collect():
        assert r.ids == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
