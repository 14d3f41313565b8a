"""Ids against a published implementation of the same vocabulary, and exact round trips."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorecraft.llm.lexicon import Lexicon, compile_lexicon
from scorecraft.llm.tokens import SPLIT, Vocabulary, _Pieces, decode, encode, whole_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_round_trip(spark, corpus):
    # Made-up texts with special tokens, digits, odd white space and one very long word.
    odd = ["a<|endoftext|>b <|endoftext|>", "it's  we'll\t\n\n 12 345", "  x\x1c\x85y", "ab" * 5000, "\U0001f600́​", " "]
    docs = corpus.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    reference = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode(encode(docs, PATH, lexicon_words=300), PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == texts[row.doc_id]


def test_the_lexicon_does_not_depend_on_the_texts(spark, corpus):
    spark.sparkContext.setJobGroup("lexicon", "what runs before the first text is encoded")
    try:
        encode(corpus, PATH, lexicon_words=300)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("lexicon")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    words = whole_words(Vocabulary(PATH), 300)
    assert len(set(words)) == 300 and all(SPLIT.findall(word) == [word] for word in words)


def test_words_are_split_alike_at_every_character():
    reference = Tokenizer.from_file(PATH).pre_tokenizer
    characters = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 4096):
        text = "".join(f"a{c}1{c} " for c in characters[start:start + 4096])
        assert [m.span() for m in SPLIT.finditer(text)] == [span for _, span in reference.pre_tokenize_str(text)]


def test_lexicon_finds_its_words_only(tmp_path):
    words = {w.encode(): w[::-1].encode() for w in ["", "a", "nation", "station", "stations", "ration", "rat", "été"]}
    compile_lexicon(words, str(tmp_path / "words"))
    lexicon = Lexicon(str(tmp_path / "words"))
    assert {w: lexicon.find(w) for w in words} == words
    assert [lexicon.find(w) for w in (b"natio", b"nations", b"b", b"rats")] == [None] * 4


def test_merging_takes_the_lowest_rank_first():
    vocabulary = Vocabulary(PATH)
    assert b"".join(vocabulary.token_bytes[i] for i in np.frombuffer(vocabulary.merged(b" aaaaabababa"), "<u4").tolist()) == b" aaaaabababa"


def test_empty_table(corpus):
    assert encode(corpus.where(F.lit(False)), PATH).collect() == []


def test_long_and_short_words_merge_alike(prose):
    vocabulary = Vocabulary(PATH)
    for word in [*prose(5, 300).split(), "aaaa", "ababab", "", "x", "naïve", "\U0001f600"]:
        raw = word.encode()
        assert vocabulary.merged(raw) == vocabulary._merged_long([vocabulary.byte_ids[b] for b in raw])


class Marked(dict):
    def __missing__(self, word):
        return word.encode() + b"|"


def test_cutting_at_spaces_changes_no_word():
    pieces = _Pieces(Marked())
    characters = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]
    for text in (f"a{c} b{c}. {c}c {c}. {c}" for c in characters):
        assert pieces.of_text(text) == pieces.of(text), ascii(text)
