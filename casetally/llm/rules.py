"""Quality rules learned from labels: an ordered list of threshold conjunctions that reject documents.

Sequential covering grows one rule at a time from labelled counts: it adds the condition with the largest
information gain until no clean document is covered, then drops trailing conditions that don't hold up on
documents kept aside, and goes on with what the rule leaves. The list is a plain conditional expression over
text measures, so judging documents is one pass of built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import settled

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Measures that rules may use, each a share of the document's words, characters or lines.
MEASURES = ("symbols_per_word", "repeated_words", "repeated_lines", "capitals", "exclamations_per_word", "distinct_words",
            "chars_per_word")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words_in_repeats(words: Column, window: int = 3) -> Column:
    """Words that lie in some run of ``window`` words found twice or more in ``words``."""
    def flagged(runs: Column) -> Column:
        same = lambda run, at: run["hash"] == F.get(runs, at)["hash"]
        return F.filter(runs, lambda run, i: F.coalesce(same(run, i - 1), F.lit(False)) | F.coalesce(same(run, i + 1), F.lit(False)))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda start, i: F.least(F.coalesce(F.get(starts, i + 1) - start, F.lit(window)), F.lit(window)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def runs(all_words: Column) -> Column:
        hashed = F.transform(all_words, lambda word, i: F.struct(
            F.xxhash64(word, *[F.get(all_words, i + k) for k in range(1, window)]).alias("hash"), i.alias("start")))
        return F.slice(hashed, 1, F.greatest(F.size(all_words) - (window - 1), F.lit(0)))

    starts = _let(F.sort_array(_let(words, runs)), lambda sorted_runs: F.sort_array(F.transform(flagged(sorted_runs), lambda r: r["start"])))
    return _let(starts, covered)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over each whole text, and the ``MEASURES`` derived from them; a null text counts as empty.

    Counts (long): ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one) and ``n_repeat_words`` (words in three-word runs that occur again in the text).
    Columns with those names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    blank = "[\\x20\\x09-\\x0D]"
    words = F.filter(F.split(value, blank + "+"), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    repeats = lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines))
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _words_in_repeats(w).alias("n_repeat_words"),
                                            F.size(F.array_distinct(w)).alias("distinct")))
    chars = F.length(value)
    counted = docs.withColumns({
        "_words": counts, "_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), repeats(x).cast("long").alias("repeated"))),
        "word_chars": _without(value, SPACES).cast("long"), "n_symbols": (chars - _without(value, SYMBOLS)).cast("long"),
        "_marks": chars - _without(value, "!"), "_capitals": chars - F.length(F.regexp_replace(value, "\\p{Lu}+", ""))})
    per = lambda n, whole: F.when(whole > 0, n / whole).otherwise(0.0)
    n = F.col("_words.n_words")
    return counted.withColumns({
        "n_words": n, "n_dup_lines": F.col("_lines.repeated"), "n_repeat_words": F.col("_words.n_repeat_words"),
        "symbols_per_word": per(F.col("n_symbols"), n), "repeated_words": per(F.col("_words.n_repeat_words"), n),
        "repeated_lines": per(F.col("_lines.repeated"), F.col("_lines.n")), "capitals": per(F.col("_capitals"), F.col("word_chars")),
        "exclamations_per_word": per(F.col("_marks"), n), "distinct_words": per(F.col("_words.distinct"), n),
        "chars_per_word": per(F.col("word_chars"), n)}).drop("_words", "_lines", "_marks", "_capitals")


@dataclass(frozen=True)
class Condition:
    """``measure`` at or above ``threshold``, or below it."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.measure) >= self.threshold if self.above else F.col(self.measure) < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all_hold(rule: Rule) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.column()
    return held


def _best_condition(rows: DataFrame, measures: tuple[str, ...]) -> tuple[float, Condition | None, int]:
    """The condition with the largest gain on the growing rows, its gain, and the clean rows covered before it."""
    cells = rows.where("_grow").select("_bad", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("c"))
    # Values were rounded to thresholds before, so this is a few rows for each measure.
    counted = cells.groupBy("c.measure", "c.value").agg(F.sum(F.col("_bad").cast("int")).alias("bad"), F.count("_bad").alias("n"))
    table: dict[str, list[tuple[float, int, int]]] = {}
    for row in counted.collect():
        table.setdefault(row["measure"], []).append((row["value"], row["bad"], row["n"] - row["bad"]))
    best: tuple[float, Condition | None] = (0.0, None)
    clean = 0
    for measure, values in sorted(table.items()):
        bad, clean = sum(v[1] for v in values), sum(v[2] for v in values)
        below_bad = below_clean = 0
        for value, own_bad, own_clean in sorted(values):
            for above, p, n in ((True, bad - below_bad, clean - below_clean), (False, below_bad, below_clean)):
                if p and (p < bad or n < clean):
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + clean)))
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(measure, above, value))
            below_bad, below_clean = below_bad + own_bad, below_clean + own_clean
    return (*best, clean)


def learn_rules(labelled: DataFrame, bad: str, measures: tuple[str, ...] = MEASURES, key: str = "doc_id", most_rules: int = 8,
                most_conditions: int = 4, precision: float = 0.9, steps: int = 24) -> list[Rule]:
    """Learn an ordered list of rules that each cover mostly rows whose boolean column ``bad`` is true.

    Thresholds are ``steps`` quantiles of each measure among the bad and among the clean rows. Rules grow on two
    thirds of the rows, dealt by ``key``, and a rule is taken if on the others at least ``precision`` of what it
    covers is bad. Rows with a null label are left out; without labels of both kinds there is no rule.
    """
    rows = labelled.where(F.col(bad).isNotNull()).select(F.col(bad).alias("_bad"), (F.pmod(F.xxhash64(F.col(key)), F.lit(3)) < 2).alias("_grow"), *measures)
    shares = [i / steps for i in range(1, steps)]
    quantiles = settled(rows).groupBy("_bad").agg(*[F.percentile_approx(m, shares, 10_000).alias(m) for m in measures]).collect()
    if len(quantiles) < 2:
        return []
    for m in measures:
        cuts = sorted({cut for row in quantiles for cut in row[m]})
        steps_up = F.lit(-1.0)  # below all thresholds; measures are never negative
        for cut in cuts:
            steps_up = F.when(F.col(m) >= cut, F.lit(cut)).otherwise(steps_up)
        rows = rows.withColumn(m, steps_up)
    # Equal rows count together from here on.
    rows = settled(rows)
    rules: list[Rule] = []
    for _ in range(most_rules):
        rule: Rule = ()
        while len(rule) < most_conditions:
            gain, condition, clean = _best_condition(rows.where(_all_hold(rule)), measures)
            if condition is None or rule and not clean:
                break
            rule = (*rule, condition)
        if not rule:
            break
        aside = rows.where("not _grow").agg(*[F.count_if(_all_hold(rule[:n]) & (F.col("_bad") == wanted))
                                              for n in range(1, len(rule) + 1) for wanted in (True, False)]).first()
        worth = [(aside[2 * i] - aside[2 * i + 1]) / max(1, aside[2 * i] + aside[2 * i + 1]) for i in range(len(rule))]
        kept = worth.index(max(worth)) + 1
        if (worth[kept - 1] + 1) / 2 < precision or not aside[2 * kept - 2]:
            break
        rules.append(rule[:kept])
        rows = rows.where(~_all_hold(rule[:kept]))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, as an ordered conditional expression; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(_all_hold(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def is_short() -> Column:
    """Whether a text has fewer than 50 words, by the counts of ``with_measures``."""
    return F.col("n_words") < 50


def mostly_repeats() -> Column:
    """Whether over half of a text's words lie in repeats, by the counts of ``with_measures``."""
    return 100 * F.col("n_repeat_words") > 50 * F.col("n_words")


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Learn rules from ``labels`` (``label`` 0: bad) and judge every row of ``docs``.

    Returns ``key``, the columns ``keep``, the counts of ``with_measures``, and ``rule``, the rule that rejects the row (null: none does).
    """
    measured = settled(with_measures(docs.select(key, *keep, F.col(text).alias("_text")), "_text").drop("_text"))
    bad = labels.select(F.col(key), (F.col(label) == 0).alias("_label")).where("_label is not null").dropDuplicates([key])
    rules = learn_rules(measured.join(bad, key), "_label", key=key)
    return measured.withColumn("rule", first_rule(rules)).drop(*MEASURES)
