"""Each operator against a plain computation, on small made-up rows that include odd ones."""

import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkflow.llm.decontaminate import test_passages as find_test_passages
from rinkflow.llm.languages import fit_languages, identify_languages
from rinkflow.llm.near_copies import drop_near_copies, near_copies
from rinkflow.llm.packing import Patterns, pack_documents
from rinkflow.llm.personal_data import find_personal_data
from rinkflow.llm.repeated_bytes import repeated_bytes
from rinkflow.llm.repeated_passages import repeated_passages
from rinkflow.llm.secrets import find_secrets
from rinkflow.llm.similar_vectors import similar_vectors
from rinkflow.llm.spans import replaced
from rinkflow.llm.url_filter import Rule, best_split, host_words, judge_urls, word_counts

# Invented prose: numbered words, so that every stretch of text is known to be new.
PROSE = " ".join(f"word{i}" for i in range(120))
OTHER = " ".join(f"term{i}" for i in range(120))
TEXTS = [(1, PROSE), (2, PROSE), (3, PROSE.replace("word60", "changed")), (4, OTHER), (5, None), (6, ""), (7, "one two"),
         (8, "One TWO"), (9, " \n "), (9, "a repeated id"), (None, "no id at all"), (10, PROSE + " " + OTHER), (11, "é" * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, repeats, short and long texts, and an extra column named like a result."""
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, spans string")


def empty(docs):
    return docs.where("false")


def test_near_copies(docs):
    rows = {(r.doc_id, r.n_shingles): r.component_id for r in near_copies(docs).collect()}
    assert rows[1, 116] == rows[2, 116] == rows[3, 116] == 1
    assert rows[4, 116] == 4 and rows[10, 236] == 10
    assert rows[7, 1] == rows[8, 1] == 7
    assert rows[5, 0] == 5 and rows[6, 0] == 6 and rows[9, 0] == 9
    assert near_copies(empty(docs)).count() == 0


def test_near_copies_of_long_texts(spark):
    """Texts long enough to be compared in parts, with partners that are cut in other ways."""
    def text(*spans):
        return " ".join(f"w{i}" for start, stop in spans for i in range(start, stop))
    rows = [(1, text((0, 4400))), (2, text((0, 3600))), (3, text((9000, 12000), (0, 1300))), (4, text((20000, 21100))), (5, text((20100, 21000))),
            (6, text((21000, 21100), (30000, 30900)))]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


def test_drop_near_copies_keeps_one_of_each_group(docs):
    kept = drop_near_copies(docs.unionAll(docs))
    assert kept.columns == docs.columns
    texts = Counter(r.text for r in kept.collect())
    assert sum(n for t, n in texts.items() if t in (PROSE, TEXTS[2][1])) == 1
    assert texts[OTHER] == 1 and texts[None] == 1


def test_test_passages(spark, docs):
    items = spark.createDataFrame([("a", " ".join(f"word{i}" for i in range(50, 64))), ("b", "one two"), ("c", None), (None, "term1 term2")],
                                  "item_id string, text string")
    rows = {(r.doc_id, r.n_words): r for r in find_test_passages(docs, items).collect()}
    assert rows[1, 120].hit_spans == [50, 64] and rows[1, 120]["items"] == ["a"] and rows[1, 120].contaminated
    assert rows[3, 120].n_hit == 0
    assert rows[8, 2].contaminated and rows[8, 2].n_hit == 2
    assert rows[4, 120].n_hit == 2 and rows[4, 120]["items"] == [] and not rows[4, 120].contaminated
    assert rows[5, 0].n_hit == 0 and not rows[5, 0].contaminated
    assert find_test_passages(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_languages_on_held_out_documents(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    learned = fit_languages(table.where("doc_id % 2 = 0"))
    found = identify_languages(table.where("doc_id % 2 = 1"), learned)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("é",)], "text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, learned).collect()] == [True, True, True, False]


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, size=64).collect()
    expected = Counter()
    for doc_id, text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 64):
            piece = b"".join(i.to_bytes(4, "little") for i in ids[start:start + 64])
            expected[doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_patterns_place_every_piece_once():
    histogram = {10: 3, 7: 5, 3: 11, 1: 2}
    patterns = Patterns(histogram, 10)
    assert Counter(s[0] for s in patterns.slots for _ in range(s[1], s[2])) == histogram
    assert patterns.sequences == 10


def test_personal_data(spark):
    # Made-up contact details; the card number is a published test number.
    text = "mail a.b@c.example.org, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +49 (30) 1234-567"
    lines = [(i, f"membership account: user{i:04d}@mail.example.org end") for i in range(60)] + [(99, "membership account: QX-99812-77 end")]
    df = spark.createDataFrame([(-1, text), (-2, None)] + lines, "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert [rows[-1][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    assert rows[-1].base_spans.startswith("email:5:22,ip:27:37,card:")
    assert rows[-2].spans == ""
    assert rows[99].base_spans == "" and rows[99].spans == "email:20:31"


def test_secrets(spark):
    # Made-up credentials.
    rows = [("password = 'hunter22' x",), ("token=abc",), ("AKIA" + "Q7" * 8,), ("deadbeef" * 3,), (None,),
            ("the credential (Zk8vQ2mX9tLr4WcY7bNp3HsD) was sent",), ("the credential (internal_account_number_12) was sent",)]
    found = find_secrets(spark.createDataFrame(rows, "text string"))
    spans = [r.spans for r in found.collect()]
    assert spans[:5] == ["assign:0:20", "", "access:0:20", "hex:0:24", ""]
    assert spans[5] == "assign:16:40"
    assert replaced(found, "spans", "text", "#").first().text == "#' x"


def test_secrets_assigned_to_names(spark):
    # Made-up credentials, and a path that the text has already named.
    value = "wJ4rXu7nFe9MK2dGbPx8RfiC3yQzT6vLh5Ws0aNk"
    path = "/etc/service/server_2048.pem"
    before = ["AWS_SECRET_ACCESS_KEY=", 'secret_key = "', "private_key=", "client_secret_v2: ", "secret_for_the_billing_service_of_2020: ", "token SESSION_ID_2=",
              "the credential ("]
    rows = [(i, b + value) for i, b in enumerate(before)] + [(99, f"see {path} private_key={path}")]
    found = {r.i: r.spans for r in find_secrets(spark.createDataFrame(rows, "i int, text string")).collect()}
    for i, b in enumerate(before):
        start, end = map(int, found[i].split(":")[1:])
        assert start <= len(b) and end == len(b) + len(value), b
    assert found[99] == ""


def test_repeated_bytes(docs):
    rows = {(r.doc_id, r.n_bytes): r for r in repeated_bytes(docs).collect()}
    size = len(PROSE)
    assert rows[1, size].n_removed == size and rows[1, size].n_spans == 1
    assert rows[10, size + 1 + len(OTHER)].n_removed in (size + len(OTHER), size + len(OTHER) + 1)
    assert rows[11, 600].n_removed == 600
    assert rows[5, 0].n_removed == 0
    assert repeated_bytes(empty(docs)).count() == 0


def test_repeated_passages(spark):
    shared = ". ".join(" ".join(f"S{i}w{j}" for j in range(9)) for i in range(6)) + "."
    df = spark.createDataFrame([(1, f"{OTHER} {shared} {PROSE}"), (2, f"begin here {shared} end"), (3, PROSE.replace("word", "other")), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.removed for r in repeated_passages(df).collect()}
    assert found == {1: False, 2: True}


def test_repeated_passages_of_any_layout(spark):
    """Shared passages of 55 words: short lines, no punctuation, one whole sentence of 20 words, and two words in turn."""
    def run(name, start, stop):
        return " ".join(f"{name}{i}" for i in range(start, stop))
    shared = ["\n".join(run("line", i, i + 4) for i in range(0, 56, 4)), run("plain", 0, 55),
              f"{run('s', 0, 17)}. {run('s', 17, 37)}. {run('s', 37, 55)}", "left right " * 28]
    rows = [(2 * i + k, f"{run(f'a{i}{k}x', 0, 301 + k)} {passage} {run(f'b{i}{k}x', 0, 300)}") for i, passage in enumerate(shared) for k in (0, 1)]
    found = {r.doc_id for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == set(range(8))


def test_passages_just_similar_enough_are_all_found(spark):
    """Pairs of passages with a similarity of 0.82, all with one common phrase."""
    def text(i, end):
        return f"the same five common words {' '.join(f'p{i}w{j}' for j in range(54))} {' '.join(f'{end}{i}e{j}' for j in range(6))}."
    rows = [(2 * i + k, text(i, end)) for i in range(200) for k, end in enumerate("xy")]
    found = {r.doc_id: r.cluster_id for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(200) if 2 * i not in found or found[2 * i] != found.get(2 * i + 1)] == []


def test_similar_vectors(spark):
    base = [float(i % 7) - 3 for i in range(16)]
    near = [x + 0.1 for x in base]
    rows = [(1, base), (2, [2 * x for x in base]), (3, near), (4, [-x for x in base]), (5, None), (6, [0.0] * 16), (7, [float("nan")] * 16), (8, base), (9, [1.0])]
    found = {r.vec_id: tuple(r)[1:] for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert all(found[i] == (3, 1, i == 1) for i in (1, 2, 3, 8))
    assert all(found[i] == (0, i, True) for i in (4, 5, 6, 7, 9))


def test_host_words(spark):
    """Names that texts use split into their words; others stay whole, however many short words they hold."""
    title = "<title>The weather in the news: as we see it, c and o at her house</title>"
    pages = [(title, "news.weather.com", "/as/in"), (title, "newsweather.net", "/"), (None, "casino.org", "/we"), (None, "", "")]
    pages = spark.createDataFrame(pages * 50, "html string, host string, path string")
    found = {r.host: r.host_words for r in host_words(pages.select("host").distinct(), word_counts(pages)).collect()}
    assert found == {"news.weather.com": ["com", "news", "weather"], "newsweather.net": ["net", "news", "weather"], "casino.org": ["casino", "org"]}


def test_more_languages_than_a_machine_word_has_bits(spark):
    """Seventy made-up languages, each with an alphabet of its own."""
    def text(i, k):
        letters = [chr(0x4E00 + 20 * i + j) for j in range(20)]
        return " ".join("".join(letters[(k + j * s) % 20] for j in range(5)) for s in range(1, 12))
    rows = [(f"l{i:02d}", text(i, k % 4)) for i in range(70) for k in range(8)]
    table = spark.createDataFrame(rows, "lang string, text string")
    assert identify_languages(table, fit_languages(table)).where("lang != lang_pred").count() == 0


def test_urls(spark):
    assert best_split("cheappills", [(0, 5, -3.0), (5, 10, -4.0), (0, 2, -3.0)], 1000) == ["cheap", "pills"]
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/")]
    good = [(i, f"http://a{i}.org/news/{i}", "<title>news of pills</title>") for i in range(20)]
    bad = [(100 + i, f"http://BAD.org/x/pills/{i}?q", None) for i in range(20)]
    odd = [(200, None, None), (201, "no scheme", ""), (202, "http://other.net/pills/7", ""), (203, "http://other.net/news/7", "")]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(good + bad + odd, "page_id long, url string, html string"), rules).collect()}
    assert found[0] == ("a0.org", "/news/0", "org/", "allow")
    assert found[100] == ("bad.org", "/x/pills/0", "bad.org/x/", "block")
    assert found[200][:3] == ("", "", None)
    assert found[202][3] == "block" and found[203][3] == "allow"
    assert re.fullmatch("allow|block", found[201][3])
