"""Learned decision lists of quality rules, in Spark expressions throughout.

Every whole text is measured with SQL functions.  Sequential covering then
learns rules from labelled measures: each rule grows a conjunction of thresholds
that picks out poor documents, is pruned on rows kept apart, and takes what it
covers out of the rows for the next.  The rules become one ordered conditional
expression.

Defined results: a null or empty text has no words and fails the base rule;
without labels, or without rules that hold on the rows kept apart, only the base
rule decides; equal texts get equal verdicts."""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.llm.labelled import fold, training_rows
from privlake.session import checkpointed, read_table

#: Labelled documents that rules are learned from, about.
TRAINING_ROWS = 8000

#: The base rule: fewest words, and percent of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: Words in a window whose repetition counts.
WINDOW = 5

#: A rule's least share of poor documents among those it rejects, and conditions at most.
PRECISION, CONDITIONS = 0.95, 3

#: Thresholds tried for each measure.
CUTS = 24

#: What rules compare, by name, from the measures of a text.
FEATURES = {
    "words": "measures.n_words",
    "mean word length": "measures.word_chars / greatest(1, measures.n_words)",
    "symbols per word": "measures.n_symbols / greatest(1, measures.n_words)",
    "capitals per character": "measures.n_capitals / greatest(1, measures.word_chars)",
    "share of repeated words": "measures.n_repeat_words / greatest(1, measures.n_words)",
    "share of repeated lines": "measures.n_dup_lines / greatest(1, measures.n_lines)",
}


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``measures``, a struct of counts over the whole text:
    words, characters in words, symbols, capitals, lines with a word, such lines
    equal to an earlier one, and words in windows that occur again.

    Repeated windows are found by sorting 64-bit window hashes with their places
    packed into the low bits, so that a very long text takes no more than its
    length times the logarithm of it.  Each step is a column of its own, used
    more than once by the next, which keeps Spark from computing it per element."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda members: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{members}]+", "")).cast("long")
    place = lambda packed: F.col("_hashed.mask").bitwiseAND(packed)
    window_at = lambda packed: F.get("_windows", place(packed).cast("int"))
    same = lambda a, b: ((a - place(a)) == (b - place(b))) & (window_at(a) == window_at(b))
    return (documents
            .withColumn("_words", words)
            .withColumn("_lines", lines)
            .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
            .withColumn("_windows", F.transform(
                F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))),
                lambda first, i: F.xxhash64(first, *(F.get("_hashes", i + k) for k in range(1, WINDOW)))))
            .withColumn("_hashed", F.expr("named_struct('bits', length(bin(size(_windows))), "
                                          "'mask', shiftleft(1L, length(bin(size(_windows)))) - 1)"))
            .withColumn("_sorted", F.sort_array(F.transform(
                "_windows", lambda window, i: (window - place(window)).bitwiseOR(i.cast("long")))))
            .withColumn("_again", F.sort_array(F.transform(
                F.filter("_sorted", lambda x, i: F.coalesce(same(x, F.get("_sorted", i - 1)), F.lit(False))
                         | F.coalesce(same(x, F.get("_sorted", i + 1)), F.lit(False))), place)))
            .withColumn("measures", F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                only(r"#*$%&|<>").alias("n_symbols"), only("A-Z").alias("n_capitals"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.aggregate(F.transform("_again", lambda at, i: F.least(
                    F.lit(WINDOW).cast("long"), F.coalesce(F.get("_again", i + 1) - at, F.lit(WINDOW).cast("long")))),
                    F.lit(0).cast("long"), lambda total, size: total + size).alias("n_repeat_words")))
            .drop("_words", "_lines", "_hashes", "_windows", "_hashed", "_sorted", "_again"))


@dataclass(frozen=True)
class Condition:
    """A measure above a threshold, or at most as large."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.column()
    return held


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects the document, from 1; else 0."""
    number = F.lit(0)
    for n, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(_holds(rule), n).otherwise(number)
    return number


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with most information gain towards poor documents, from
    one histogram of all measures."""
    names = list(cuts)
    cell = lambda name: F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < F.expr(FEATURES[name])))
    counts = (rows.select("label", F.posexplode(F.array(*map(cell, names))).alias("feature", "cell"))
              .groupBy("feature", "cell").agg(F.sum(1 - F.col("label")).alias("poor"), F.count("*").alias("n")).collect())
    poor, n = (sum(r[x] for r in counts if r["feature"] == 0) for x in ("poor", "n"))
    best, chosen = 1e-9, None
    for f, name in enumerate(names):
        for k, cut in enumerate(cuts[name]):
            above = [r for r in counts if r["feature"] == f and r["cell"] > k]
            up, un = sum(r["poor"] for r in above), sum(r["n"] for r in above)
            for side, p, t in ((True, up, un), (False, poor - up, n - un)):
                gain = p * (log2(p / t) - log2(poor / n)) if p else 0
                if gain > best:
                    best, chosen = gain, Condition(name, side, cut)
    return chosen


def learn_rules(known: DataFrame, precision: float = PRECISION) -> list[Rule]:
    """Rules from rows with ``doc_id``, ``label`` (1: good) and ``measures``."""
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    found = known.agg(*(F.percentile_approx(F.expr(x).cast("double"), shares, 1000).alias(name)
                        for name, x in FEATURES.items())).first()
    cuts = {name: sorted(set(found[name] or [])) for name in FEATURES}
    apart = fold("doc_id", 3) == 0
    rules: list[Rule] = []
    while True:
        left = known.where(first_rule(rules) == 0)
        rule: Rule = ()
        while len(rule) < CONDITIONS:
            condition = _best_condition(left.where(~apart & _holds(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            return rules
        stems = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = left.where(apart).agg(*(F.struct(F.count_if(_holds(s) & (F.col("label") == 0)), F.count_if(_holds(s)))
                                         for s in stems)).first()
        worth = [(p + 1) / (n + 2) for p, n in counts]
        kept = worth.index(max(worth))
        poor, covered = counts[kept]
        if not poor or poor < precision * covered:
            return rules
        rules.append(stems[kept])


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from about ``rows`` documents with ``quality`` labels."""
    known = measure(training_rows(documents, labels, "quality", rows)).select("doc_id", "label", "measures")
    return learn_rules(checkpointed(known))


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents with ``measures``, ``base_failed``, ``rule`` and ``kept``."""
    failed = F.expr(f"measures.n_words < {LEAST_WORDS} or "
                    f"100 * measures.n_repeat_words > {MOST_REPEATED} * measures.n_words")
    return (measure(documents).withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass.  The filter also names a row number, which Spark
    may not compute twice; otherwise it would copy the measures' steps into the
    filter, and each step's copies into the next."""
    judged = judge(documents.select(F.struct("*").alias("row"), "text"), rules)
    return (judged.select("row", "kept", F.monotonically_increasing_id().alias("number"))
            .where("kept and number >= 0").select("row.*"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return (judge(documents, fit_rules(documents, read_table(spark, root, "labels")))
            .select("doc_id", *(f"measures.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                          "n_repeat_words")), "base_failed", "kept", "rule"))
