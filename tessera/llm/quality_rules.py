"""Quality rules as a ledger of failure bits.

``rule_ledger`` reads every text once and keeps, per document, the measurements and one bit for each
rule that it fails. Texts are not needed after that: a policy is a named, versioned choice of rules,
applied to the ledger by a bit mask, and ``ablation`` counts from the same bits what each rule of a
policy rejects, alone or with others. A new policy over known rules never reads the corpus again.

Null texts count as empty: no words, so they fail the rule on few words. Repeated rows stay. An empty
table gives an empty ledger. Other columns of the input are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import in_slices
from tessera.session import pin
from tessera.sources.tables import read_table

#: Rule name to the condition under which a document fails it. A rule's place is its bit: append new
#: rules, never reorder, so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "shouting": "2 * n_upper_words > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
PROSE = Policy("prose-1", tuple(RULES))

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")


def words_in_repeats(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = upto = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + size - max(at, upto)
            upto = at + size
    return covered


def measure(text: str) -> tuple[int, ...]:
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), words_in_repeats(words), sum(map(bytes.isupper, words)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        rows = [measure(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*rows))],
            ["doc_id", *_MEASURES])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed_rules`` (bit i: fails the i-th rule) of every document."""
    measured = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_measured, "doc_id bigint, " + ", ".join(f"{name} bigint" for name in _MEASURES))
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
            for i, fails in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]))


def apply_policy(ledger: DataFrame, policy: Policy, column: str = "kept") -> DataFrame:
    """Add ``column``: whether the document passes every rule of ``policy``."""
    return ledger.withColumn(column, F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0)


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that only it rejects, which a
    policy without the rule would keep. Counted from one row per combination of bits."""
    combinations = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits"))
                    .agg(F.count(F.lit(1)).alias("n_docs")))
    bits = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("bigint").alias("bit"))
                     for rule in policy.rules))
    return (combinations.select("bits", "n_docs", F.explode(bits).alias("of"))
            .groupBy(F.lit(policy.version).alias("policy"), F.col("of.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("of.bit")) != 0, F.col("n_docs"))), F.lit(0))
                 .alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("n_docs"))), F.lit(0))
                 .alias("n_failed_alone")))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger of all documents, then judge them by the prose policy."""
    ledger = pin(rule_ledger(read_table(spark, tables_dir, "documents")), "rule_ledger")
    judged = apply_policy(apply_policy(ledger, PROSE), BASE, "base_kept")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~F.col("base_kept")).alias("base_failed"), "kept", "failed_rules")
