"""Token files, token alignment and periodic runs against plain computations, on small made-up rows that include odd ones."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rinkflow.llm import token_alignment
from rinkflow.llm.periodic_runs import find_runs, periodic_runs, strongest_run
from rinkflow.llm.staging import staged
from rinkflow.llm.token_alignment import PieceTokens, align_tokens, shared_ends, with_pair_counts
from rinkflow.llm.token_files import TokenFolder, read_text_tokens, read_token_files, write_token_files
from rinkflow.sources.sinks import work_dir

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: the strings of special tokens, bytes outside the vocabularies, white space and a block character.
TEXTS = [(4, "The quick brown fox jumps over the unbelievably lazy dog. " * 40), (2, None), (1, ""), (3, "a <|endoftext|> b </s> <0x0A>"),
         (7, "日本語 😀 naïve café"), (7, "the id again"), (None, "no id"), (5, "  two  blanks\n\n\tand tabs "), (6, "a▁b"), (8, " "), (9, "x" * 5000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, a repeated id and extra columns named like results."""
    rows = [(i, t, "x", 0, 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, start int, n_links int").repartition(3)


def test_token_files_round_trip(spark, docs):
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, BYTE_LEVEL, shard_tokens=500)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    expected = defaultdict(list)
    for doc_id, text in TEXTS:
        expected[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    rows = read_token_files(spark, path).collect()
    assert len(TokenFolder(path).manifest["shards"]) > 1
    assert [r.id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids in expected[r.id]
        start += len(ids)
    for doc_id, ids in expected.items():
        assert sorted(i.tolist() for i in read_text_tokens(path, doc_id)) == sorted(ids)
    assert read_text_tokens(path, 12345) == []


def test_token_files_of_an_empty_table(spark, docs):
    path = work_dir(spark, "token-files")
    write_token_files(docs.where("false"), path, BYTE_LEVEL)
    assert read_token_files(spark, path).count() == 0 and read_text_tokens(path, 1) == []


def test_token_files_refuse_another_dictionary(spark, docs):
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, BYTE_LEVEL)
    TokenFolder(path).write("dictionary", b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_text_tokens(path, 1)


def aligned_plainly(text, a_tokens, a_model, b_model):
    """Groups and pairs of one text, token by token."""
    expected = b" " + (text or "").encode()
    a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
    b_bytes = [bytes([int(p[3:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
    a_bytes = [a_tokens[i] for i in a]
    if not text or b"".join(a_bytes) != expected or b"".join(b_bytes) != expected:
        return [], []
    a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    groups, pairs, before = [], [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        sides = [[i for i, e in zip(ids, ends) if before < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        pairs.append((sides[0][-1], sides[1][-1]))
        before = end
    return groups, pairs


def test_alignment(docs):
    a_model, b_model = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    a_tokens = token_alignment.ByteLevelTokens(BYTE_LEVEL).bytes
    plain = {(i, t): aligned_plainly(t, a_tokens, a_model, b_model) for i, t in TEXTS}
    count = Counter(p for _, pairs in plain.values() for p in pairs)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    rows = with_pair_counts(staged(align_tokens(docs, BYTE_LEVEL, PIECES), "aligned")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        groups, pairs = plain[r.doc_id, r.text]
        assert r.groups == ";".join(groups) and r.n_groups == len(groups)
        assert (r.n_links, r.n_best, r.count_sum) == (len(pairs), sum(count[p] == best[p[1]] for p in pairs), sum(count[p] for p in pairs))
    assert {r.doc_id for r in rows if r.n_a == 0} == {1, 2, 6}


def test_alignment_of_an_empty_table(docs):
    assert with_pair_counts(staged(align_tokens(docs.where("false"), BYTE_LEVEL, PIECES), "aligned")).count() == 0


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    tokens, text = PieceTokens(PIECES), "several  words,\n with   blanks and ünusual signs " * 30
    whole = tokens.ids([text, "short"])
    monkeypatch.setattr(token_alignment, "PIECE_CHARACTERS", 40)
    assert [i.tolist() for i in tokens.ids([text, "short"])] == [i.tolist() for i in whole]


def test_shared_ends():
    draw = random.Random(5)
    for _ in range(300):
        sides = [sorted(draw.sample(range(200), draw.randint(1, 90)) + [200, 300]) for _ in range(2)]
        a, b = map(np.array, sides)
        edges = np.searchsorted(a, [200, 300])
        found = shared_ends(a, b, np.array([0, edges[0] + 1]), edges)
        assert a[found].tolist() == sorted(set(sides[0]) & set(sides[1]))


def runs_plainly(words, min_words, min_periods):
    """Every maximal stretch of every period, less those that have a smaller period."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            if len(stretch) >= max(min_words, min_periods * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs():
    draw = random.Random(7)
    for _ in range(500):
        size, letters = draw.randint(24, 250), draw.choice([1, 2, 3, 40])
        words = [draw.randrange(min(letters, size)) for _ in range(size)]
        for _ in range(draw.randint(0, 3)):
            start, period = draw.randrange(size), draw.randint(1, 40)
            for i in range(start + period, min(size, start + draw.randint(period, 5 * period + 30))):
                words[i] = words[i - period]
        for least in ((24, 3), (10, 4)):
            assert [tuple(r) for r in find_runs(np.array(words), *least)] == runs_plainly(words, *least)


def test_periodic_texts(spark):
    # Made-up lines; the white space includes a no-break space, which belongs to words.
    tail = "one\ttwo three\n" * 9
    rows = [(1, f"begin here {tail}end"), (2, None), (3, ""), (4, "na\u00a0na " * 30), (5, "a b " * 12 + "c d e " * 8), (6, "all words differ here " * 2)]
    found = periodic_runs(spark.createDataFrame(rows, "id long, text string").withColumn("runs", F.lit("x"))).withColumn("best", strongest_run(F.col("runs")))
    rows = {r.id: r for r in found.collect()}
    assert [tuple(r) for r in rows[1].runs] == [(2, 27, 3)] and rows[1].collapsed == "begin here one two three end"
    assert rows[2].runs == rows[3].runs == [] and rows[2].collapsed == rows[3].collapsed == "" and rows[2].best is None
    assert tuple(rows[4].best) == (0, 30, 1) and rows[4].collapsed == "na\u00a0na"
    assert [tuple(r) for r in rows[5].runs] == [(0, 24, 2), (24, 24, 3)] and tuple(rows[5].best) == (0, 24, 2)
    assert rows[5].collapsed == "a b c d e" and rows[6].runs == []
    assert periodic_runs(found.where("false").select("text")).count() == 0


def test_token_checksums_are_those_of_the_ids(spark, docs):
    path = work_dir(spark, "token-files")
    write_token_files(docs.where("doc_id = 8"), path, BYTE_LEVEL)
    row = read_token_files(spark, path).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids)) and np.frombuffer(row.ids, "<u4").tolist() == [220, 2]
