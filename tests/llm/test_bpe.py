"""Encoding against the public tokenizers library on the same file."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopflow.llm import bpe
from shopflow.llm.bpe import BytePairs, decoder, document_tokens, encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PAIRS = BytePairs(open(VOCABULARY, encoding="utf-8").read())
PUBLIC = Tokenizer.from_file(VOCABULARY)

ODD = ["", " \n", "Hello  WÖRLD's end", "<|endoftext|>", "a<|startoftext|>b <|endoftext", "ΣΑΣ ΟΔΟΣ", "İstanbul", "é é",
       "x\x1cy\x85z​　w\x00", "aaaaaaaaaaaaaaaaaaaaaaaa", "$$$%%%", "１２ ²³ Ⅷ", "日本語 العربية 👩‍👩‍👧", "don't we'll I'd 's",
       "the " * 3000, "ab" * 3000]


def same(text: str) -> None:
    ids = PUBLIC.encode(text, add_special_tokens=False).ids
    assert PAIRS.encode(text) == ids
    assert PAIRS.decode(ids) == PUBLIC.decode(ids, skip_special_tokens=False)


def test_odd_texts():
    for text in ODD:
        same(text)


def test_long_words_are_not_remembered():
    same("short " + "ab" * 500 + " " + "1x" * 500)
    before = PAIRS.short_piece.cache_info().currsize, PAIRS.short_word.cache_info().currsize
    same("short " + "ba" * 500 + " " + "x!" * 500 + " short")
    after = PAIRS.short_piece.cache_info().currsize, PAIRS.short_word.cache_info().currsize
    assert after[0] == before[0] and after[1] <= before[1] + 2


def test_repeated_words_are_looked_up_once():
    def lookups() -> int:
        return sum(cache.cache_info().hits + cache.cache_info().misses for cache in (PAIRS.short_piece, PAIRS.short_word))

    before = lookups()
    same("the cats, " * 1000)
    assert lookups() - before <= 5


def test_special_tokens_are_told_from_the_same_words_in_upper_case():
    same("<|endoftext|> <|ENDOFTEXT|> a<|StartOfText|>b<|startoftext|>")


def test_texts_in_portions(monkeypatch):
    monkeypatch.setattr(bpe, "PORTION", 20)
    texts = pa.array([None, *ODD, None, "end"])[1:]
    ids = PAIRS.encode_all(texts)
    assert ids.to_pylist() == [PUBLIC.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
    assert PAIRS.decode_all(ids).to_pylist() == [PUBLIC.decode(i, skip_special_tokens=False) for i in ids.to_pylist()]
    assert PAIRS.decode_all(PAIRS.encode_all(texts[:0])).to_pylist() == []


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abcdefgTHEin' \n<|>éßñ0"), st.characters(exclude_categories=["Cs", "Cn", "Co"], max_codepoint=0x2FFF)), max_size=60))
def test_any_text(text):
    same(text)


def test_columns(spark):
    rows = [(i, t) for i, t in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = docs.select("doc_id", encoder(spark, VOCABULARY)("text").alias("ids"))
    got = {r.doc_id: (r.ids, r.back) for r in got.withColumn("back", decoder(spark, VOCABULARY)("ids")).collect()}
    for i, text in rows:
        ids = PUBLIC.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, PUBLIC.decode(ids, skip_special_tokens=False))


def test_document_digests_encode_each_text_once(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([None, *ODD])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digests = document_tokens(spark, str(tmp_path), VOCABULARY)
    got = {r.doc_id: tuple(r)[1:] for r in digests.collect()}
    for i, text in rows:
        ids = PUBLIC.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), PUBLIC.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        digests.explain()
    [calls] = re.findall(r"ArrowEvalPython \[(.*?)\], \[", plan.getvalue())
    assert calls.count("(text#") == 1
