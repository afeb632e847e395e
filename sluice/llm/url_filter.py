"""URL filters: rules for hosts and paths, and a logistic regression for urls that no rule fits.

The regression sees hashed character n-grams of host and path. It is fitted on a table of labelled urls when a job starts.
A small table for a start is below; give your own for real work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sluice.llm.tables import read
from sluice.llm.words import LOWER, mix, text_bytes

# (host, path, verdict); a rule fits the host and all its subdomains if the url's path starts with the rule's.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Words that are common in urls of kinds that a text corpus does without (gambling, drug sales, pornography, loans, fakes,
# piracy, fraud), and in those of kinds that it wants.
UNWANTED = """
casino roulette blackjack jackpot slots poker betting bookmaker bingo lottery gambling wager odds
viagra cialis pharmacy pills tramadol xanax steroids meds rx prescription dietpills
porn xxx sex nude escort webcam milf hardcore hookup adult erotic fetish cams
payday loans cash credit forex bitcoin doubler profit millionaire debt
replica rolex fake counterfeit outlet cheap discount bonus free win winner prize giftcard claim
warez keygen crack torrent serials pirated download cracked
phishing infected popunder adserver banner clicks traffic backlinks spam followers
""".split()
ORDINARY = """
library university faculty physics lectures museum history exhibition archive letters
weather forecast news politics parliament council minutes gazette wiki encyclopedia dictionary
recipes kitchen bread garden roses hiking routes birds species travel temples ferries railway timetable station
tutorial docs manual forum thread maths geometry chemistry biology fossils climate research papers journal astronomy
hospital health vaccines dentist school curriculum lessons language theatre orchestra poetry film reviews
football fixtures chess running cycling swimming carpentry bakery bookshop market vegetables restoration knitting
radio podcasts science philosophy court rulings ministry farm harbour village church bridge river
""".split()
MODEL_BLOCKS = 0.7  # chance from which the model blocks; most of the web is wanted, while half of the labelled urls are not
TRAINING_URLS = 100_000  # labelled urls that the model is fitted on at most, chosen by a hash
SIZES = (3, 4, 5)
FEATURES = 1 << 15
STEPS, RATE, DECAY = 400, 2.0, 1e-4


def ngram_features(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Url number and feature number of every n-gram; each url begins and ends with a space."""
    import pyarrow as pa

    data, offsets = text_bytes(pa.array((" " + urls.fillna("") + " ").to_list(), pa.string()))
    folded = LOWER[data].astype(np.uint64)
    owner = np.repeat(np.arange(len(urls)), np.diff(offsets))
    rows, features = [], []
    for size in SIZES:
        count = max(0, len(data) - size + 1)
        grams = np.full(count, size, np.uint64)
        for i in range(size):
            grams = grams * np.uint64(257) + folded[i:i + count]
        inside = owner[:count] == owner[size - 1:size - 1 + count]
        rows.append(owner[:count][inside])
        features.append((mix(grams[inside]) % np.uint64(FEATURES)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


class UrlModel:
    """Logistic regression; a url's n-grams share a weight of one."""

    def __init__(self, urls: list[str], unwanted: list[bool]):
        if not urls:  # nothing is known to be unwanted
            self.weights, self.bias = np.zeros(FEATURES), -1.0
            return
        rows, features = ngram_features(pd.Series(urls))
        target, size = np.array(unwanted, float), np.maximum(1, np.bincount(rows, minlength=len(urls)))
        self.weights, self.bias = np.zeros(FEATURES), 0.0
        for _ in range(STEPS):
            wrong = (target - self._chance(rows, features, size)) / np.sqrt(size)
            self.weights += RATE * (np.bincount(features, wrong[rows], FEATURES) / len(urls) * 10 - DECAY * self.weights)
            self.bias += RATE * wrong.mean()

    def _chance(self, rows: np.ndarray, features: np.ndarray, size: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, self.weights[features], len(size)) / np.sqrt(size) + self.bias
        return 1 / (1 + np.exp(-score))

    def unwanted(self, urls: pd.Series) -> np.ndarray:
        """The chance that each url is unwanted."""
        if not len(urls):
            return np.empty(0)
        rows, features = ngram_features(urls)
        return self._chance(rows, features, np.maximum(1, np.bincount(rows, minlength=len(urls))))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _site(url: pd.Series) -> pd.Series:
    """Host and path without the registry's suffix, which says nothing about a site."""
    found = url.str.extract(r"^([^/?#]*)(.*)$")
    return found[0].str.replace(r"(\.example)?\.[^.]*$", "", regex=True) + found[1]


def fit_urls(labelled: DataFrame, most: int = TRAINING_URLS) -> UrlModel:
    """A model of labelled urls (url, unwanted), without scheme; of larger tables about `most` rows are taken."""
    rows = labelled.select("url", "unwanted").dropna()
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("url").toPandas()
    return UrlModel(list(_site(chosen["url"])) if len(chosen) else [], list(chosen["unwanted"]))


def starting_urls(spark: SparkSession) -> DataFrame:
    """Labelled urls made of this module's words: each word with several others of its kind, in host and path."""
    rows = []
    for words, unwanted in ((UNWANTED, True), (ORDINARY, False)):
        for step in (1, 7, 18):
            for i, word in enumerate(words):
                other, third = words[(i + step) % len(words)], words[(i + 2 * step + 1) % len(words)]
                rows.append((f"{word}{'-' * (i % 2)}{other}.test/{third}", unwanted))
    return spark.createDataFrame(rows, "url string, unwanted boolean")


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted) for every row of pages (page_id, url).

    The longest rule that fits decides; `rule` is null where none fits, and the model's verdict stands. `unwanted` is the
    model's chance that the url is to be blocked. A null url, or one without ://, has no host and path and is allowed.
    Repeated rows are rows of their own. Other columns are ignored. `labelled` has the urls to learn from (url without
    scheme, unwanted), by default those of this module.
    """
    session = pages.sparkSession
    model = session.sparkContext.broadcast(fit_urls(starting_urls(session) if labelled is None else labelled))

    @F.pandas_udf(DoubleType())
    def unwanted(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series(model.value.unwanted(_site(host + path)))

    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    fits = [F.when(((F.col("host") == h) | F.endswith("host", F.lit(f".{h}"))) & F.startswith("path", F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    rows = rows.withColumns({"fit": F.coalesce(*fits), "unwanted": unwanted("host", "path")})
    judged = F.when((F.col("unwanted") > MODEL_BLOCKS) & (F.col("host") != ""), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", judged).alias("verdict"), "unwanted")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to leave out by their url."""
    return url_verdicts(read(spark, folder, "pages"))
