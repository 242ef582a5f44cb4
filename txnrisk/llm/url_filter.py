"""URL filter: host and path rules first, then a weighted vocabulary.

Rules allow or block a host with its subdomains, or a part of its paths. A URL that no rule fits
is searched for all terms of the vocabulary in one pass of an Aho-Corasick automaton. A term
counts where no letter or digit adjoins it. One strict term rejects a URL, and so do several different soft
ones that weigh ``REJECT_WEIGHT`` together. Everyday words weigh less than telling ones, so two of them
alone reject nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.text import fold_ascii
from txnrisk.sources.tables import read_table

#: Rule -> verdict.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Terms of adult, gambling, pharmacy, link-farm and tracking sites that no other site uses.
STRICT_TERMS = (
    "porn", "porno", "xxx", "x-rated", "adult-x", "hentai", "camgirls", "sexcam", "escorts",
    "casino", "casinos", "slots-online", "sportsbook", "viagra", "cialis", "spam", "link-farm",
    "warez", "torrents", "doubleclick", "adserver", "popunder", "clickbait",
)
#: Terms that such sites combine and other sites use singly, with the weight of each: 2 for telling terms,
#: 1 for words that are common elsewhere.
SOFT_TERMS = {
    "adult": 2, "nude": 2, "girls": 2, "cam": 2, "dating": 2, "bet": 2, "bets": 2, "betting": 2, "poker": 2,
    "bingo": 2, "jackpot": 2, "slots": 2, "pills": 2, "meds": 2, "payday": 2, "tracker": 2, "backlinks": 2,
    "crack": 2, "keygen": 2, "ads": 2, "ad": 2,
    "sex": 1, "hot": 1, "win": 1, "bonus": 1, "free": 1, "cheap": 1, "discount": 1, "pharmacy": 1, "loans": 1,
    "crypto": 1, "track": 1, "tracking": 1, "click": 1, "banner": 1, "farm": 1, "seo": 1, "download": 1,
}
REJECT_WEIGHT = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for a URL without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return fold_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, the first in code-point order among equals, else null."""
    fits = lambda rule: (
        F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])
        & path.startswith("/" + rule.partition("/")[2])
    )
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


def vocabulary_automaton(strict: Sequence[str], soft: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    # A soft term never rejects alone.
    weights = {term: min(weight, REJECT_WEIGHT - 1) for term, weight in soft.items()} | dict.fromkeys(strict, REJECT_WEIGHT)
    for term, weight in weights.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def vocabulary_weight(url: str, automaton: ahocorasick.Automaton) -> int:
    """Sum of the weights of the different terms found; ``REJECT_WEIGHT`` and more reject the URL."""
    url = url.lower()
    found = {
        hit
        for end, hit in automaton.iter(url)
        if not url[end + 1 : end + 2].isalnum()
        and (end < len(hit[0]) or not url[end - len(hit[0])].isalnum())
    }
    return sum(weight for _, weight in found)


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] | None = None,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Mapping[str, int] = SOFT_TERMS,
) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url).

    ``strict`` and ``soft`` are lower-case terms, the soft ones with their weights.

    Null and empty URLs are allowed, as nothing speaks against them. A URL without ``://`` has no
    host for rules but is searched for terms.
    """
    rules = RULES if rules is None else rules

    def weigh(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = vocabulary_automaton(strict, soft)
        for batch in urls:
            yield batch.fillna("").map(lambda url: vocabulary_weight(url, automaton)).astype("int32")

    weight = F.pandas_udf(weigh, "int")
    host, path = host_and_path(F.col("url"))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    return (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
        .withColumn("weight", weight("url"))
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce(ruled, F.when(F.col("weight") >= REJECT_WEIGHT, "block").otherwise("allow")).alias("verdict"),
        )
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
