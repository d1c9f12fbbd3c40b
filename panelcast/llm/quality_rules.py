"""Quality rules: an ordered list of readable threshold rules learned from labels.

Every text gets a few statistics (words, symbols, repeated lines and phrases).
``learn_rules`` covers the labelled low-quality documents one rule after the
other: a rule grows by the condition with the largest information gain, then
loses its last conditions while that makes it more precise on rows it was not
grown on.  A rule enters the list only if it is precise there too, so ordinary
documents are kept.  The result is a chain of ``CASE WHEN`` conditions.

All work on rows is done by DataFrame functions.  The driver sees only counts per
statistic and threshold.  NULL and empty texts have zero words and fail the base
rule; rows whose label is NULL teach nothing; without labels no rule is learned
and the base rule alone decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import let, whole_row, words_of, written

MIN_WORDS = 50
N_THRESHOLDS = 24
MAX_RULES = 12
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_COVERED = 5
# Rules are learned from about this many labelled documents (all when there are fewer).
SAMPLE_ROWS = 20_000


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice, each counted once."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x.h == F.get(s, k + 1).h) | (F.when(k > 0, F.get(s, k - 1).h) == x.h)),
            lambda x: x.i,
        )))
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, p: F.struct(p.alias("last"), (a.n + F.least(F.lit(3), p - a["last"])).alias("n")),
            lambda a: a.n,
        )

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Column ``row`` (the input row) and one column for each count over its text."""
    content = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_lines": F.size("lines"),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    parts = docs.select(whole_row(docs)).withColumns({"words": words_of(content), "lines": lines})
    # inline() keeps later filters from repeating these expressions.
    return parts.select("row", F.inline(F.array(F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]))))


def _rates() -> dict[str, Column]:
    """The quantities that rules compare with thresholds."""
    s = {k: F.col(k).cast("double") for k in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")}
    words, lines = (F.greatest(s[k], F.lit(1.0)) for k in ("n_words", "n_lines"))
    return {
        "words": s["n_words"],
        "characters per word": s["word_chars"] / words,
        "symbols per word": s["n_symbols"] / words,
        "repeated share of lines": s["n_dup_lines"] / lines,
        "repeated share of words": s["n_repeat_words"] / words,
    }


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated 3-word windows."""
    n = F.col("n_words")
    return (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * n)


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    threshold: float

    def column(self, rates: dict[str, Column]) -> Column:
        return rates[self.rate] >= self.threshold if self.above else rates[self.rate] < self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>=' if self.above else '<'} {self.threshold:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all conditions of any rule is rejected."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def keeps(self) -> Column:
        """The list as one ordered conditional expression."""
        if not self.rules:
            return F.lit(True)
        rates = _rates()
        chain = F
        for rule in self.rules:
            chain = chain.when(_all(c.column(rates) for c in rule), F.lit(False))
        return chain.otherwise(F.lit(True))

    def __str__(self) -> str:
        return "\n".join(["reject if " + " and ".join(map(str, r)) for r in self.rules] + ["otherwise keep"])


def _all(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def learn_rules(labelled: DataFrame, label: str = "label", key: str = "key") -> DecisionList:
    """Learn a decision list from rows with statistics, ``label`` (1 keep, 0 reject) and ``key``.

    Rows are first counted per combination of binned rates, so every later step
    reads a small table; a third of the rows (by hash of ``key``) only prunes.
    """
    rates = _rates()
    names = list(rates)
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.array(*rates.values()).alias("x"), (F.col(label) == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 0).alias("prune"))
    rows = written(rows, "quality_rates")
    steps = [k / N_THRESHOLDS for k in range(1, N_THRESHOLDS)]
    # Thresholds from both classes, so that a rare class gets its share of them.
    found = rows.groupBy("bad").agg(*[
        F.percentile_approx(F.get("x", F.lit(k)), steps, 1000).alias(str(k)) for k in range(len(names))]).collect()
    cuts = [sorted({v for r in found for v in r[str(k)]}) for k in range(len(names))]
    if len(found) < 2:
        return DecisionList()
    bins = [sum((F.get("x", F.lit(k)) >= c).cast("int") for c in cuts[k]).alias(f"b{k}") for k in range(len(names))]
    cells = written(rows.select("bad", "prune", *bins).groupBy("prune", *[f"b{k}" for k in range(len(names))]).agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")), "quality_cells")

    def binned(c: Condition) -> Column:
        k = names.index(c.rate)
        above = F.col(f"b{k}") > cuts[k].index(c.threshold)
        return above if c.above else ~above

    def totals(where: Column, tests: list[Column]) -> list[tuple[float, float]]:
        row = cells.where(where).agg(*[
            F.coalesce(F.sum(F.when(t, F.col(v))), F.lit(0)) for t in tests for v in ("bad", "good")]).first()
        return [(row[2 * i], row[2 * i + 1]) for i in range(len(tests))]

    rules: list[tuple[Condition, ...]] = []
    left = F.lit(True)
    while len(rules) < MAX_RULES:
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            best = _best_condition(cells.where(left & ~F.col("prune") & _all(map(binned, rule))), names, cuts)
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        parts = totals(left & F.col("prune"), [_all(map(binned, rule[: n + 1])) for n in range(len(rule))])
        worth = [(bad - good) / (bad + good) if bad + good else -1.0 for bad, good in parts]
        size = worth.index(max(worth)) + 1
        bad, good = parts[size - 1]
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(tuple(rule[:size]))
        left = left & ~_all(map(binned, rules[-1]))
    return DecisionList(tuple(rules))


def _best_condition(cells: DataFrame, names: list[str], cuts: list[list[float]]) -> Condition | None:
    """The condition with the largest information gain on the rows covered so far."""
    counts = cells.select("bad", "good", F.posexplode(F.array(*[f"b{k}" for k in range(len(names))])).alias("k", "b"))
    by_bin = {(r.k, r.b): (r.bad, r.good) for r in counts.groupBy("k", "b").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()}
    bad, good = (sum(v[i] for (k, _), v in by_bin.items() if k == 0) for i in (0, 1))
    if not bad or not good:
        return None
    best, gain = None, 1e-9
    for k, name in enumerate(names):
        low_bad = low_good = 0
        for b, cut in enumerate(cuts[k]):
            more = by_bin.get((k, b), (0, 0))
            low_bad, low_good = low_bad + more[0], low_good + more[1]
            for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if p >= MIN_COVERED and (g := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > gain:
                    best, gain = Condition(name, above, cut), g
    return best


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample_rows: int = SAMPLE_ROWS, with_base: bool = True
) -> DecisionList:
    """Learn the list from the documents that ``labels`` marks with ``quality`` 0 or 1.

    Of more than ``sample_rows`` labelled documents, a share is taken by hash of the key.
    ``with_base`` leaves out documents that fail the base rule anyway.
    """
    marks = labels.where("quality IS NOT NULL").select(F.col(key).alias("key"), F.col("quality").alias("label"))
    share = min(1.0, sample_rows / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = docs.select(F.col(key).alias("key"), F.col("text")).join(marks, "key")
    rows = with_statistics(known).select("*", "row.key", "row.label")
    return learn_rules(rows.where(~base_failed()) if with_base else rows)


def judged(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Input rows as ``row`` with statistics, ``base_failed`` and ``kept``."""
    checked = with_statistics(docs).withColumn("base_failed", base_failed())
    return checked.withColumn("kept", ~F.col("base_failed") & rules.keeps())


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of the learned quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rules = rules_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judged(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
