"""Allow or block web addresses: listed rules first, else a logistic regression.

The regression sees the character runs of 3 to 5 bytes of an address's host and
path, hashed into a fixed number of columns, and is trained when the job starts
on the labelled addresses below (or on a table of your own). Its weights have a
fixed size, so every task gets them; the addresses themselves never move.

A null address, or one without "://", has an empty host and path; no rule fits
it and the regression's verdict on empty text (allow) holds. Repeated rows are
judged alike, rows are never dropped, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.texts import batch_bytes, byte_values, gram_hashes

#: Columns that the character runs are hashed into.
N_COLUMNS = 1 << 15
RUN_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """A verdict on all addresses of a host, its subdomains included, whose path begins so."""

    verdict: str
    host: str
    path: str


#: The house rules; of those that fit an address, the longest holds.
RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: Labelled addresses, made up under the reserved ending ".example". First sites worth reading,
#: then sites of advertising, spam, gambling, adult content, drugs, piracy, loans and phishing.
ALLOWED = """
www.dailyherald.example/en/2041.html     news.northport.example/politics/budget   blog.gardenpath.example/en/1180
history-museum.example/exhibits/bronze   m.cityweather.example/fr/77              library.university.example/books
recipes.homecook.example/soups/leek      docs.opentools.example/guide/install     www.rivertown.example/en/3317
forum.cyclists.example/thread/90122      wiki.mathnotes.example/prime-number      www.thelantern.example/es/428/
science.weekly.example/physics/magnets   blog.annaberg.example/de/6641            woodenboats.example/plans/dinghy
health-service.example/advice/fever      m.tribune.example/en/8123.html           island-ferry.example/timetable
www.chessclub.example/results/2008       archive.parliament.example/debates/96    music.orchestra.example/concerts
www.smallfarmers.example/es/904          translation.example/fr/2290/             jobs.townhall.example/listing/118
blog.theriver.example/en/39              photos.mountain.example/de/5561          www.teachers.example/en/lessons/7
m.thestation.example/fr/412              energy.research.example/papers/heat      kids.storytime.example/red-hen
www.oldmaps.example/es/1650.html         ornithology.example/en/thrushes          blog.shorelines.example/en/5000/
the-other-side.example/en/211            www.bakerstreet.example/fr/6120          m.informatics.example/en/4011
www.handwerk.example/de/815              literature.ateneo.example/es/33          courses.algebra.example/week-4
www.winterthur.example/de/1204           www.farmhouse.example/en/barns           athletics-field.example/results
www.adelaide.example/en/streets          history-of-treatment.example/en/510      m.betterment.example/en/12
cheapside.example/en/market-hall         www.thethird.example/en/9                blog.thinking.example/fr/3108
local-news.example/en/2007/harvest       www.another-station.example/de/77        city-council.example/minutes/14
blog.nation.example/es/5150              public-library.example/en/opening        m.therapists.example/en/684
www.edition.example/de/3006.html         museum-friends.example/en/letters        www.notable.example/en/4419
stories.hearth.example/fr/18             weather-station.example/es/1402          science-teacher.example/tides
www.anderson.example/en/7052/            open-university.example/de/courses       m.retention.example/en/860
""".split()
BLOCKED = """
www.casino-royal.example/en/bonus        lucky-casino.example/slots               online-casino.example/en/5520
m.casino-spins.example/de/31             best-bets.example/en/odds                sports-bets.example/es/44
bets-online.example/fr/908               free-spins.example/poker                 m.win-big.example/en/7331
poker-win.example/fr/5                   win-cash.example/en/lottery              free-poker.example/es/612
www.spam-mailer.example/en/110           spam-links.example/de/9                  link-farm.example/en/881/
seo-farm.example/backlinks               click-farm.example/es/27                 m.spam-host.example/fr/4100
free-money.example/en/claim-prize        free-gifts.example/es/win-a-phone        free-prizes.example/en/63
ads.popunder.example/click/7             www.ads-server.example/banner/300x250    ads-network.example/fr/21
m.popup-ads.example/en/2218              click-track.example/pixel.gif            track-user.example/en/404
ad-tracker.example/beacon                track-clicks.example/de/1093             banner-ads.example/es/880
www.adult-video.example/en/55            adult-chat.example/de/live               m.adult-cams.example/fr/301
xxx-tube.example/en/3                    hot-xxx.example/es/12                    xxx-video.example/de/7744
free-porn.example/fr/8                   porn-tube.example/en/196                 sex-cams.example/en/1
live-sex.example/es/2052                 www.cheap-meds.example/en/order          buy-pills.example/no-prescription
diet-pills.example/en/771                cheap-viagra.example/es/90               buy-viagra.example/de/408
pills-online.example/fr/67               cheap-watches.example/replica            cheap-replica.example/en/1330
crack-keygen.example/download            free-crack.example/de/19                 warez-torrent.example/full-movie
torrent-movie.example/en/24              warez-keygen.example/fr/5009             account-verify.example/login/bank
verify-login.example/en/password         secure-login.example/update/account      payday-loans.example/en/fast-cash
quick-loans.example/apply                fast-cash-loans.example/es/318           cheap-loans.example/en/92
""".split()


def host_and_path(url: str = "url") -> tuple[F.Column, F.Column]:
    """The host (A-Z lower-cased) and path of an address; both empty if it has no "://"."""
    text, pattern = F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def longest_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> F.Column:
    """The longest of ``rules`` that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & F.col(path).startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def run_columns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, weight) of every character run; a row's weights fall with its number of runs."""
    starts, raw = batch_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    rows, columns = [], []
    for k in RUN_LENGTHS:
        hashes = gram_hashes(byte_values(raw), k)
        inside = owner[:len(hashes)] == owner[k - 1:]
        rows.append(owner[:len(hashes)][inside])
        columns.append((hashes[inside] % np.uint64(N_COLUMNS)).astype(np.int64))
    row, column = np.concatenate(rows), np.concatenate(columns)
    return row, column, 1 / np.sqrt(np.bincount(row, minlength=len(texts)))[row]


def train(texts: Sequence[str], blocked: Sequence[bool], penalty: float = 1e-3,
          steps: int = 400, rate: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and offset of the regression, by gradient descent over a small labelled table.

    Runs that most addresses share, such as "http" or ".com", tell little and count for less.
    """
    row, column, value = run_columns(pa.array(texts, pa.string()))
    truth = np.asarray(blocked, dtype=float)
    pairs = np.unique(np.stack([row, column]), axis=1)
    rarity = np.log((1 + len(truth)) / (1 + np.bincount(pairs[1], minlength=N_COLUMNS)))
    value = value * rarity[column]
    weights, offset = np.zeros(N_COLUMNS), 0.0
    for _ in range(steps):
        margin = np.bincount(row, value * weights[column], len(truth)) + offset
        error = 1 / (1 + np.exp(-margin)) - truth
        weights -= rate * (np.bincount(column, value * error[row], N_COLUMNS) / len(truth) + penalty * weights)
        offset -= rate * error.mean()
    return weights * rarity, offset


def probability(texts: Sequence[str] | pa.Array, weights: np.ndarray, offset: float) -> np.ndarray:
    """The regression's probability for each text that its address should be blocked."""
    row, column, value = run_columns(pa.array(texts, pa.string()))
    return 1 / (1 + np.exp(-np.bincount(row, value * weights[column], len(texts)) - offset))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES,
               labelled: Sequence[tuple[str, bool]] | None = None) -> DataFrame:
    """The rows of ``pages`` with host, path, rule, verdict and score.

    ``labelled`` holds pairs of host with path and whether to block it: a small table to train on.
    ``score`` is the regression's probability that the address should be blocked.
    """
    if labelled is None:
        labelled = [(site, False) for site in ALLOWED] + [(site, True) for site in BLOCKED]
    weights, offset = train(*zip(*labelled))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probability(texts, weights, offset))

    host, path = host_and_path()
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("score", score(F.concat("host", "path")))
              .withColumn("fit", longest_rule(rules)))
    method = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule",
                         F.coalesce("fit.verdict", method).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each address of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
