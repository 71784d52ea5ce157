"""URL filtering by pattern rules indexed by their rarest literal token.

Every rule is a regular expression that can only match an address holding
certain whole tokens (runs of letters a-z and digits). A rule is filed under the
one of its tokens that is rarest among the URLs at hand. An address then looks
up its own tokens, and only the rules filed there run their expressions, so the
cost of an address hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.batches import append_columns

TOKEN = re.compile("[a-z0-9]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in the address: the host, then the path.

    A site rule goes before any phrase rule; among rules of a kind the longest
    name wins, then the first in order of names.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host and its subdomains, for paths that begin with the rule's.

    ``site`` is written ``host/path``, as in ``example.net/en/``.
    """
    host, slash, path = site.partition("/")
    tokens = TOKEN.findall(f"{host}{slash}{path}".translate(_LOWER))
    if path and TOKEN.fullmatch(path[-1].translate(_LOWER)):
        tokens.pop()  # the address may go on with more letters
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return Rule(site, verdict, pattern if slash else rf"{pattern}(?:/|\Z)", tuple(tokens), True)


def phrase_rule(phrase: str, verdict: str) -> Rule:
    """A rule for a phrase of whole tokens anywhere in the address, as in ``cheap-pills``; letters A-Z fit in any case."""
    pattern = rf"(?<![A-Za-z0-9])(?ai:{re.escape(phrase)})(?![A-Za-z0-9])"
    return Rule(phrase, verdict, pattern, tuple(TOKEN.findall(phrase.translate(_LOWER))))


def address(url: str) -> tuple[str, str]:
    """Host and path of a URL; both empty when it has no ``://``.

    The host goes up to the first ``/``, ``?`` or ``#``, letters A-Z lower-cased;
    the path from there up to ``?`` or ``#``.
    """
    rest = re.split("[?#]", url.partition("://")[2], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def token_counts(urls: DataFrame, column: str, tokens: Iterable[str]) -> dict[str, int]:
    """How many times each of the rules' tokens occurs in the URLs."""
    wanted = sorted(set(tokens))
    words = F.explode(F.split(F.lower(column), "[^a-z0-9]+")).alias("token")
    rows = urls.select(words).where(F.col("token").isin(wanted)).groupBy("token").count().collect()
    return dict.fromkeys(wanted, 0) | {r["token"]: r["count"] for r in rows}


def index_rules(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without any token are under the empty one."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge(host: str, path: str, index: dict[str, list[Rule]]) -> Rule | None:
    """The rule that decides the address, of those that its tokens fetch."""
    whole = host + path
    fetched = {r for t in {"", *TOKEN.findall(whole.translate(_LOWER))} for r in index.get(t, ())}
    fitting = [r for r in fetched if re.search(r.pattern, whole)]
    return min(fitting, key=lambda r: (not r.site, -len(r.name), r.name), default=None)


def filter_urls(urls: DataFrame, rules: Iterable[Rule], column: str = "url", default: str = "allow") -> DataFrame:
    """Each row of ``urls`` with host, path, the deciding rule and its verdict.

    Adds ``host``, ``path``, ``rule`` (null when none fits), ``site_rule``
    (whether that rule names a site) and ``verdict`` (``default`` when none
    fits). A null URL has an empty host and path. Repeated rows are judged
    alike, an empty table gives an empty one, and columns of these names are
    replaced. Rules are a hand-kept list: they and their index go to every task.
    """
    rules = list(rules)
    index = index_rules(rules, token_counts(urls, column, (t for r in rules for t in r.tokens)))

    def make():
        def verdicts(texts: list[str]):
            places = [address(t) for t in texts]
            found = [judge(*p, index) for p in places]
            return (
                [h for h, _ in places],
                [p for _, p in places],
                [r and r.name for r in found],
                [r is not None and r.site for r in found],
                [r.verdict if r else default for r in found],
            )

        return verdicts

    return append_columns(
        urls, [column], "host string, path string, rule string, site_rule boolean, verdict string", make
    )
