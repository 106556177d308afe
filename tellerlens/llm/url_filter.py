"""URL filtering based on explicit allow/block rules and a weighted term blocklist."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from tellerlens.llm.common import apply_text_udf

ALLOW, BLOCK = "allow", "block"

# Default blocklist for pornography, gambling, drug spam, piracy and advertising. A single strict
# term blocks a URL. Soft terms also have benign uses, and weak terms are usually benign.
STRICT_TERMS = """
    porn porno pornography xxx hentai camgirl camgirls
    casino casinos sportsbook
    viagra cialis levitra
    warez keygen
    adserver linkfarm clickfarm""".split()
SOFT_TERMS = """
    adult sex sexy nude nudes erotic escort escorts fetish
    bet bets betting gambling poker slots roulette jackpot
    pills meds steroids
    crack torrent nulled
    ads popup spam backlinks payday replica""".split()
WEAK_TERMS = """
    x hot girls cam cams dating
    win bonus spins lucky
    free cheap discount
    download
    click track tracker promo farm loans""".split()


class Rule(NamedTuple):
    """An allow or block rule for `host` and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


def _default_weights() -> dict[str, float]:
    return dict.fromkeys(SOFT_TERMS, 3.0) | dict.fromkeys(WEAK_TERMS, 1.0)


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs that contain any `strict` term, or at least `min_soft_terms` distinct `soft`
    terms with a total weight of at least `min_soft_weight`. Terms must be lowercase."""

    strict: frozenset[str] = frozenset(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=_default_weights)
    min_soft_terms: int = 2
    min_soft_weight: float = 4.0


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule] = (), blocklist: TermBlocklist | None = None
) -> DataFrame:
    """Add a `verdict` (`allow` or `block`) for each `url`, plus the columns that explain it.

    - `host`: the text from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased.
    - `path`: the text after the host, up to `?` or `#`.
    - `rule`: host and path of the longest matching rule, or null. It overrides the blocklist, and
      block rules win ties on length. Rules are compiled into the query plan, so they are intended
      for a small number of exceptions.
    - `strict_terms`, `soft_terms`, `soft_weight`: blocklist matches in the full percent-decoded
      URL, which determine the verdict when no rule matches. Each term counts once, and only if any
      adjacent letters belong to other terms: `sex` matches in `hotsex24` but not in `essex`.

    A URL that is null, empty or missing `://` gets an empty host and path. Rows are classified
    independently, so duplicates are preserved and empty input gives empty output. Input columns
    with any of the names above are overwritten; all others are preserved.
    """
    blocklist = blocklist or TermBlocklist()
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, url_pattern, 1), ascii_uppercase, ascii_lowercase
    )
    terms, rule = col("verdict"), col("rule")
    is_blocked = (size(terms["strict"]) > 0) | (
        (size(terms["soft"]) >= blocklist.min_soft_terms)
        & (terms["weight"] >= blocklist.min_soft_weight)
    )
    # Reuse output column names for the two intermediate structs to avoid clashes with input columns.
    return (
        pages.withColumns({"host": host, "path": regexp_extract(url, url_pattern, 2)})
        .withColumns(
            {
                "rule": _match_longest_rule(rules),
                "verdict": _match_terms(url, blocklist),
            }
        )
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": coalesce(
                    rule["verdict"], when(is_blocked, BLOCK).otherwise(ALLOW)
                ),
                "strict_terms": terms["strict"],
                "soft_terms": terms["soft"],
                "soft_weight": terms["weight"],
            }
        )
    )


def find_bounded_terms(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """Return terms that are part of a contiguous run of terms with no letter on either side."""
    matches = [
        (last + 1 - len(term), last + 1, term) for last, term in automaton.iter(text)
    ]
    starts = {
        start
        for start, _, _ in matches
        if not text[max(start - 1, 0) : start].isalpha()
    }
    ends = {end for _, end, _ in matches if not text[end : end + 1].isalpha()}
    for start, end, _ in matches:
        if start in starts:
            starts.add(end)
    for start, end, _ in reversed(matches):
        if end in ends:
            ends.add(start)
    return {term for start, end, term in matches if start in starts and end in ends}


def _match_terms(url: Column, blocklist: TermBlocklist) -> Column:
    automaton = ahocorasick.Automaton()
    for term in (*blocklist.strict, *blocklist.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_url(url: str) -> tuple[list[str], list[str], float]:
        matches = (
            sorted(find_bounded_terms(automaton, unquote(url).lower()))
            if len(automaton)
            else []
        )
        strict = [term for term in matches if term in blocklist.strict]
        soft = [term for term in matches if term in blocklist.soft]
        return strict, soft, sum(blocklist.soft[term] for term in soft)

    return apply_text_udf(
        match_url, "strict array<string>, soft array<string>, weight double", url
    )


def _match_longest_rule(rules: Iterable[Rule]) -> Column:
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule} neither allows nor blocks.")
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        rule_exprs.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(
        *rule_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
