"""URL filter: explicit rules first, then a classifier on words in host and path.

Host labels such as ``cheapflights`` are split into words by a unigram model:
every substring that is a known word is joined to its frequency, and a
Viterbi pass picks the most probable split.  A multinomial naive Bayes model
on these words and the path's words, fitted on the URLs that rules decide,
judges all others.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.staging import staged

ALLOW, BLOCK = "allow", "block"

#: Longest host label of the domain name system; longer ones are kept whole.
LONGEST_LABEL = 63

#: Longest word of the unigram model.
LONGEST_WORD = 20


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path begins with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z as a-z) and path of a URL column.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end;
    the path goes on to ``?``, ``#`` or the end.  Both are empty for nulls
    and for texts without ``://``.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), upper, lower), part(2)


def _rule_columns(rules: list[Rule]) -> tuple[F.Column, F.Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, or null."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in page titles and between the marks of paths.

    Hosts are left out: they repeat their own names, which would then never be split.
    So are single letters, of which any name could be made.
    """
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1)
    texts = F.concat_ws(" ", title, "path")
    return (pages.select(F.explode(F.split(F.lower(texts), r"[^\p{L}]+")).alias("word"))
            .where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count())


def best_split(label: str, words: list[tuple[int, int, float]], total: int) -> list[str]:
    """Most probable split of ``label``; ``words`` are (start, end, log probability) of known words in it.

    A stretch may also be one unknown word, as probable as a word seen once
    among ``total`` and ten times less so for each of its characters.
    Names such as ``casino`` thus stay whole where no text uses them.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, score in words:
        ending.setdefault(end, []).append((start, score))
    best = [(0.0, 0)]
    for end in range(1, len(label) + 1):
        options = [(best[start][0] + -math.log(total + 1) - (end - start) * math.log(10), start) for start in range(end)]
        options += [(best[start][0] + score, start) for start, score in ending.get(end, [])]
        best.append(max(options))
    parts: list[str] = []
    end = len(label)
    while end:
        start = best[end][1]
        parts.append(label[start:end])
        end = start
    return parts[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host`` and its ``host_words``: letters of all labels, split by the unigram model.

    Works on distinct labels, and joins their substrings to the word counts,
    so neither table has to fit one machine.
    """
    labels = hosts.select("host", F.explode(F.array_distinct(F.split("host", r"[^\p{L}]+"))).alias("label")).where("label != ''")
    known = labels.select("label").distinct().where(F.length("label") <= LONGEST_LABEL)
    starts = known.select("label", F.explode(F.sequence(F.lit(0), F.length("label") - 1)).alias("start"))
    parts = starts.select("label", "start", F.explode(F.sequence(
        F.col("start") + 1, F.least(F.col("start") + LONGEST_WORD, F.length("label")))).alias("end"))
    parts = parts.withColumn("word", F.substring("label", F.col("start") + 1, F.col("end") - F.col("start")))
    total = counts.agg(F.sum("count")).first()[0] or 1
    found = parts.join(counts, "word").groupBy("label").agg(
        F.collect_list(F.struct("start", "end", F.log(F.col("count") / total).alias("score"))).alias("words"))
    split = F.udf(lambda label, words: best_split(label, [tuple(w) for w in words or []], total), "array<string>")
    words = labels.join(found, "label", "left").select("host", F.when(
        F.col("words").isNull(), F.array("label")).otherwise(split("label", "words")).alias("words"))
    return words.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("words"))).alias("host_words"))


def _tokens() -> F.Column:
    """Words of the host and, marked by a slash, of the path; numbers count as one word."""
    path = F.transform(F.filter(F.split(F.regexp_replace(F.lower("path"), r"\d+", "0"), r"[^\p{L}0]+"), lambda w: w != ""),
                       lambda w: F.concat(F.lit("/"), w))
    return F.array_distinct(F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", id_column: str = "page_id") -> DataFrame:
    """Verdict for the URL of every row of ``pages``.

    Returns the id column, ``host``, ``path``, ``rule`` (name of the longest
    rule that fits, or null) and ``verdict`` (``allow`` or ``block``).  URLs
    without a rule get the classifier's verdict; ties, and all URLs when no
    rule decides any, are allowed.  A null URL has an empty host and path.
    Rows that repeat an id are judged each by its own URL.
    """
    host, path = split_url(url)
    read = pages.select(F.col(id_column).alias("id"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    counts = staged(word_counts(read), "word-counts")
    read = read.drop("html")
    name, verdict = _rule_columns(rules)
    read = read.withColumn("rule", name).withColumn("verdict", verdict)

    # Equal hosts and path forms are judged once.
    words = staged(host_words(read.select("host").distinct(), counts), "host-words")
    form = F.regexp_replace("path", r"\d+", "0")
    forms = read.groupBy("host", form.alias("path")).agg(
        *[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in (ALLOW, BLOCK)])
    forms = staged(forms.join(words, "host", "left").select("host", "path", ALLOW, BLOCK, _tokens().alias("tokens")), "forms")
    single = forms.select("host", "path", ALLOW, BLOCK, F.explode("tokens").alias("token"))
    seen = single.groupBy("token").agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)).where(f"{ALLOW} + {BLOCK} > 0")
    urls = forms.agg(F.sum(ALLOW), F.sum(BLOCK)).first()
    sums = seen.agg(F.sum(ALLOW), F.sum(BLOCK), F.count("*")).first()
    if not (urls[0] or 0) or not (urls[1] or 0):
        # One class or none was seen: it decides all.
        read = read.withColumn("judged", F.lit(BLOCK if urls[1] else ALLOW))
    else:
        weight = F.log((F.col(BLOCK) + 1) / (sums[1] + sums[2])) - F.log((F.col(ALLOW) + 1) / (sums[0] + sums[2]))
        scores = (single.select("host", "path", "token").join(seen.select("token", weight.alias("weight")), "token")
                  .groupBy("host", "path").agg(F.sum("weight").alias("score"))
                  .select("host", F.col("path").alias("form"), "score"))
        prior = math.log(urls[1] / urls[0])
        read = read.withColumn("form", form).join(scores, ["host", "form"], "left").withColumn(
            "judged", F.when(F.coalesce("score", F.lit(0.0)) + prior > 0, BLOCK).otherwise(ALLOW))
    return read.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))
