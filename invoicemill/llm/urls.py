"""URL filtering with explicit rules and a fallback classifier over host and path tokens.

Host names concatenate words (`cheappills`). A unigram model segments them into the most likely
words, and multinomial naive Bayes scores those along with the path tokens. Word counts and weights
are joined as tables, so neither vocabulary has a size limit.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    flatten,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from invoicemill.functions import ColumnOrName
from invoicemill.llm import tasks
from invoicemill.operators.skew import salted_join
from invoicemill.session import write_scratch_table

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24
_URL = r"(?s)://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# DNS labels are at most 63 characters; longer letter runs are split into multiple matches.
_LETTERS = r"\p{L}{1,63}"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
_UNKNOWN_LETTER_COST = math.log(26)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, lowercasing A-Z; empty if none."""
    host = regexp_extract(tasks.text_or_empty(url), _URL, 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: ColumnOrName) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if the URL has no `://`."""
    return regexp_extract(tasks.text_or_empty(url), _URL, 2)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the matching `rule` and `verdict` (null if none).

    `rules` maps a host and path prefix, such as `example.com/en/`, to `ALLOW` or `BLOCK`. A rule
    matches its host and all subdomains when the path starts with the prefix. The longest rule takes
    precedence, with ties broken by the longer host.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = col("host"), col("path")
    decision = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        domain = rule.partition("/")[0].lower()
        matches_host = (host == domain) | host.endswith(f".{domain}")
        matches_rule = matches_host & path.startswith(rule[len(domain) :])
        decision = decision.when(matches_rule, lit([rule, rules[rule]]))
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns({"rule": decision[0], "verdict": decision[1]})


def extract_visible_text(html: ColumnOrName) -> Column:
    """Replace HTML tags, entities, scripts and styles with spaces."""
    return regexp_replace(tasks.text_or_empty(html), _MARKUP, " ")


@dataclass(frozen=True, eq=False)
class Unigrams:
    """Unigram language model with a (word, count) table `counts` and the `total` word count."""

    counts: DataFrame
    total: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "Unigrams":
        """Fit the model by counting lowercased letter runs in the `text` column."""
        words = documents.select(explode(_extract_letter_runs("text")).alias("word"))
        counts = write_scratch_table(words.groupBy(lower("word").alias("word")).count())
        return cls(counts, counts.agg(F.sum("count")).first()[0] or 0)

    def segment(self, names: DataFrame) -> DataFrame:
        """Segment each distinct non-null `name` into its most likely `words` using Viterbi.

        An out-of-vocabulary substring costs as much as a word seen once, plus a per-letter penalty.
        """
        names = write_scratch_table(names.select("name").dropna().distinct())
        name = col("name")
        substrings = flatten(
            transform(
                sequence(lit(1), length(name)),
                lambda start: transform(
                    sequence(lit(1), lit(MAX_WORD_LENGTH)),
                    lambda n: name.substr(start, n),
                ),
            )
        )
        candidates = names.select(
            "name", explode(array_distinct(substrings)).alias("word")
        )
        known_counts = (
            salted_join(candidates, self.counts, ["word"])
            .groupBy("name")
            .agg(map_from_entries(collect_list(struct("word", "count"))).alias("known"))
        )
        word_cost = math.log(self.total + 2)

        def segment_batch(names: pa.Array, known_counts: pa.Array) -> pa.Array:
            pairs = zip(names.to_pylist(), known_counts.to_pylist())
            words = [
                _viterbi_segment(name, dict(counts or []), word_cost)
                for name, counts in pairs
            ]
            return pa.array(words, pa.list_(pa.string()))

        words = arrow_udf(segment_batch, "array<string>")("name", "known")
        return names.join(known_counts, "name", "left").select(
            "name", words.alias("words")
        )

    def tokens(self, urls: DataFrame) -> DataFrame:
        """Explode `host` and `path` into one row per `token`, keeping the other columns."""
        other_cols = urls.drop("host", "path").columns
        names = urls.select(
            *other_cols, explode(_extract_letter_runs(lower("host"))).alias("name")
        )
        host_tokens = salted_join(names, self.segment(names), ["name"]).select(
            *other_cols, lit("host:").alias("part"), explode("words").alias("word")
        )
        path_tokens = urls.select(
            *other_cols, lit("path:"), explode(_extract_letter_runs(lower("path")))
        )
        return host_tokens.union(path_tokens).select(
            *other_cols, concat("part", "word").alias("token")
        )


@dataclass(frozen=True, eq=False)
class UrlClassifier:
    """Naive Bayes classifier: the log odds of `BLOCK` are the `prior` plus the token `weights`."""

    unigrams: Unigrams
    weights: DataFrame
    prior: float

    @classmethod
    def fit(cls, examples: DataFrame, unigrams: Unigrams) -> "UrlClassifier":
        """Train on every `url` whose `verdict` is `ALLOW` or `BLOCK`, with Laplace smoothing."""
        is_blocked = col("verdict") == BLOCK
        url_counts = write_scratch_table(
            examples.filter(col("verdict").isin(ALLOW, BLOCK))
            .groupBy(
                extract_host("url").alias("host"), extract_path("url").alias("path")
            )
            .agg(
                count_if(is_blocked).alias("blocked"),
                count_if(~is_blocked).alias("allowed"),
            )
        )
        sums = [zeroifnull(F.sum(name)).alias(name) for name in ("blocked", "allowed")]
        token_counts = write_scratch_table(
            unigrams.tokens(url_counts).groupBy("token").agg(*sums)
        )
        url_totals = url_counts.agg(*sums).first()
        token_totals = token_counts.agg(*sums, count("*").alias("n")).first()
        log_p_blocked, log_p_allowed = (
            log((col(name) + 1) / max(token_totals[name] + token_totals.n, 1))
            for name in ("blocked", "allowed")
        )
        weights = token_counts.select(
            "token", (log_p_blocked - log_p_allowed).alias("weight")
        )
        return cls(
            unigrams,
            weights,
            math.log((url_totals.blocked + 1) / (url_totals.allowed + 1)),
        )

    def judge(self, pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
        """Add the `apply_rules` columns and `score`, the probability of `BLOCK`, to every row.

        If no rule matches, the verdict is `BLOCK` for a score above 0.5 and `ALLOW` otherwise.
        Out-of-vocabulary tokens are ignored, so a null or malformed URL gets the prior probability.
        A classifier trained on no examples allows everything.
        """
        with_rules = apply_rules(tasks.pack_rows(pages, url="url"), rules)
        with_rules = with_rules.withColumn("place", struct("host", "path"))
        urls = write_scratch_table(
            with_rules.select("place").distinct().select("place", "place.*")
        )
        # Decimal sums are order-independent, which keeps verdicts deterministic across reruns.
        evidence = (
            salted_join(
                write_scratch_table(self.unigrams.tokens(urls)), self.weights, ["token"]
            )
            .groupBy("place")
            .agg(
                F.sum(col("weight").cast("decimal(18, 12)"))
                .cast("double")
                .alias("evidence")
            )
        )
        log_odds = self.prior + zeroifnull("evidence")
        return tasks.unpack_rows(
            salted_join(with_rules, evidence, ["place"], "left"),
            host="host",
            path="path",
            rule="rule",
            verdict=coalesce("verdict", when(log_odds > 0, BLOCK).otherwise(ALLOW)),
            score=1 / (1 + exp(-log_odds)),
        )


def _extract_letter_runs(text: ColumnOrName) -> Column:
    return regexp_extract_all(text, lit(_LETTERS), 0)


def _viterbi_segment(name: str, counts: dict[str, int], word_cost: float) -> list[str]:
    def cost(word: str) -> float:
        if word in counts:
            return word_cost - math.log(counts[word])
        return word_cost + _UNKNOWN_LETTER_COST * len(word)

    # For each prefix of the name: (minimum cost, start index of its last word).
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(0, end - MAX_WORD_LENGTH), end)
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in starts)
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
