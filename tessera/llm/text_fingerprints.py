"""SimHash: fingerprints of texts that differ in few bits where texts differ little.

Every word and the two that follow it form a term. A term's hash votes on each bit of the fingerprint, for or
against, and a term counts with its weight: the characters of its first word, up to ``MOST_WEIGHT``, so that
frequent short words decide little. The sign of the votes gives the bit. Two texts' likeness follows from the
share of bits in which they agree.

Votes are counted four to a number: every 16th bit of a hash is added in a lane of its own. Long texts are
counted in pieces short enough for the lanes, and the pieces' votes are added, so whole texts count.

``find_near`` finds all fingerprints within a Hamming radius without comparing all. The bits are cut into
``radius + 2`` blocks. Fingerprints within the radius agree in two blocks at least, so one table per pair of
blocks, keyed by those two, brings every such pair together.

White space is space and the ASCII controls 0x09 to 0x0D. Null texts count as empty; texts without words have
the fingerprint 0. Rows that repeat key and text give one row; a repeated key with another text gives one of its
own. Empty tables give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of 64 bits in a fingerprint.
NUMBERS = 2
MOST_WEIGHT = 12
#: Terms counted together: their votes fit 15 bits, so that the highest lane stays clear of the sign.
PIECE_TERMS = 32_767 // MOST_WEIGHT
_LANES = 0x0001000100010001
_SPACE = r"[\x20\x09-\x0D]+"


def _add(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _signed(bits: int) -> int:
    """The 64-bit number with these bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprints(texts: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``bits``, the fingerprint as ``NUMBERS`` 64-bit numbers, of every text. Nothing is shuffled if
    ``texts`` is already partitioned by one of the keys."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Naming the word list once keeps it from being split anew for every word.
    terms = F.expr(f"""transform(array(words), list -> transform(list, (word, i) -> struct(
        xxhash64(word, get(list, i + 1), get(list, i + 2)) AS hash, least(length(word), {MOST_WEIGHT}) AS weight)))[0]""")
    hashes = [F.coalesce("term.hash", F.lit(0).cast("bigint"))]
    while len(hashes) < NUMBERS:
        hashes.append(F.xxhash64(hashes[-1]))
    votes = (texts.select(*keys, F.xxhash64(text).alias("same"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
             .select(*keys, "same", F.posexplode_outer(terms).alias("at", "term"))
             .select(*keys, "same", F.expr(f"coalesce(at, 0) div {PIECE_TERMS}").alias("piece"),
                     F.coalesce("term.weight", F.lit(0)).cast("bigint").alias("weight"),
                     *[one.alias(f"h{n}") for n, one in enumerate(hashes)])
             .groupBy(*keys, "same", "piece")
             .agg(F.sum("weight").alias("weight"),
                  *[F.sum(F.shiftrightunsigned(f"h{n}", shift).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"v{n}_{shift}")
                    for n in range(NUMBERS) for shift in range(16)]))
    # The lanes apart again: one count of votes for each bit, then added over all pieces of a text.
    counts = ", ".join(f"v{n}_{shift}" for n in range(NUMBERS) for shift in range(16))
    lanes = F.expr(f"flatten(transform(array({counts}), v -> transform(array(0, 16, 32, 48), lane -> shiftrightunsigned(v, lane) & 65535)))")
    whole = (votes.select(*keys, "same", F.struct("weight", lanes.alias("votes")).alias("piece"))
             .groupBy(*keys, "same").agg(F.collect_list("piece").alias("pieces")))
    summed = F.expr("""aggregate(slice(pieces, 2, size(pieces)), pieces[0], (sum, one) -> named_struct(
        'weight', sum.weight + one.weight, 'votes', zip_with(sum.votes, one.votes, (a, b) -> a + b)))""")
    # Votes above half of the weight set the bit.
    bits = F.expr(f"""transform(sequence(0, {NUMBERS - 1}), n -> aggregate(slice(summed.votes, 64 * n + 1, 64), 0L,
        (bits, votes) -> shiftleft(bits, 1) | int(2 * votes > summed.weight)))""")
    return whole.select(*keys, summed.alias("summed")).select(*keys, bits.alias("bits"))


def as_text(bits: Column | str) -> Column:
    """A fingerprint as hexadecimal digits."""
    bits = F.col(bits) if isinstance(bits, str) else bits
    return F.array_join(F.transform(bits, lambda one: F.lpad(F.hex(one), 16, "0")), "")


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return _add([F.bit_count(a[n].bitwiseXOR(b[n])) for n in range(NUMBERS)])


def likeness(a: Column, b: Column) -> Column:
    """The estimated cosine similarity of two texts' terms: 1 for equal fingerprints, 0 from half the bits on."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / (64 * NUMBERS))))


def _tables(radius: int) -> list[list[int]]:
    """The bits that each table keeps: one table per pair of blocks."""
    size, blocks = 64 * NUMBERS, radius + 2
    edges = [size * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [[_signed((a | b) >> 64 * n & (2 ** 64 - 1)) for n in range(NUMBERS)] for a, b in combinations(masks, 2)]


def find_near(queries: DataFrame, stored: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a fingerprint of ``queries`` and one of ``stored`` (both: bits) that differ in at most
    ``radius`` bits, as ``bits``, ``near`` and ``distance``. Equal fingerprints count once; join the result with
    the documents to name them."""
    tables = _tables(radius)

    def keyed(fingerprints: DataFrame, name: str) -> DataFrame:
        kept = [F.struct(F.lit(t).alias("table"), *[F.col("bits")[n].bitwiseAND(F.lit(mask)).alias(f"k{n}") for n, mask in enumerate(masks)])
                for t, masks in enumerate(tables)]
        return (fingerprints.select("bits").distinct().select(F.col("bits").alias(name), F.explode(F.array(*kept)).alias("key"))
                .select(name, "key.*"))

    differ = [F.col("bits")[n].bitwiseXOR(F.col("near")[n]) for n in range(NUMBERS)]
    agreed = [_add([F.bit_count(x.bitwiseAND(F.lit(mask))) for x, mask in zip(differ, masks)]) == 0 for masks in tables]
    first = F.coalesce(*[F.when(same, F.lit(t)) for t, same in enumerate(agreed)])
    return (keyed(queries, "bits").join(keyed(stored, "near"), ["table", *[f"k{n}" for n in range(NUMBERS)]])
            .withColumn("distance", distance(F.col("bits"), F.col("near")))
            .filter((F.col("distance") <= radius) & (F.col("table") == first))  # a pair may meet in several tables
            .select("bits", "near", "distance"))
