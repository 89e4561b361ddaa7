import re
import struct

import numpy as np
import xxhash

from tessera.llm import text_fingerprints as fp


def _plain(text):
    """The fingerprint by one vote after the other."""
    words, votes = re.findall(r"[^\x20\x09-\x0D]+", text or ""), np.zeros(64 * fp.NUMBERS, np.int64)
    for i, word in enumerate(words):
        hashed = 42
        for part in words[i:i + 3]:
            hashed = xxhash.xxh64_intdigest(part.encode(), hashed)
        for n in range(fp.NUMBERS):
            hashed = xxhash.xxh64_intdigest(struct.pack("<Q", hashed), 42) if n else hashed
            weight = min(len(word), fp.MOST_WEIGHT)
            votes[64 * n:64 * n + 64] += [weight if hashed >> bit & 1 else -weight for bit in range(64)]
    # Bits stand in the order of their lanes: 0, 16, 32, 48, 1, 17, ...
    order = [16 * lane + shift for shift in range(16) for lane in range(4)]
    return "".join(f"{int(''.join(str(int(votes[64 * n + bit] > 0)) for bit in order), 2):016x}" for n in range(fp.NUMBERS))


def test_fingerprints_match_plain_votes(spark, odd_docs):
    long = " ".join(f"w{i * i % 977}" for i in range(3 * fp.PIECE_TERMS))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50, long), (51, long + " end"), (52, "a-word-of-many-letters " * 2 * fp.PIECE_TERMS)], "doc_id long, text string"))
    got = fp.fingerprints(docs).select("doc_id", fp.as_text("bits").alias("bits")).collect()
    assert {(row["doc_id"], row["bits"].lower()) for row in got} == {(row["doc_id"], _plain(row["text"])) for row in docs.collect()}
    assert len(got) == docs.distinct().count() and fp.fingerprints(docs.limit(0)).count() == 0


def test_search_finds_all_within_the_radius(spark):
    rng = np.random.default_rng(6)
    base = [int.from_bytes(rng.bytes(16), "big") for _ in range(6)]
    prints = [one ^ sum(1 << int(bit) for bit in set(rng.integers(0, 128, rng.integers(0, 12)))) for one in base for _ in range(40)]
    rows = [([(one >> 64 * n & (2 ** 64 - 1)) - (2 ** 64 if one >> 64 * n + 63 & 1 else 0) for n in range(2)],) for one in prints]
    stored = spark.createDataFrame(rows, "bits array<long>")
    for radius in (0, 3, 6):
        near = fp.find_near(stored.limit(100), stored, radius).select(fp.as_text("bits"), fp.as_text("near"), "distance").collect()
        text = [f"{one & (2 ** 64 - 1):016X}{one >> 64:016X}" for one in prints]
        expected = {(text[i], text[j], (prints[i] ^ prints[j]).bit_count()) for i in range(100) for j in range(240)
                    if (prints[i] ^ prints[j]).bit_count() <= radius}
        assert sorted(map(tuple, near)) == sorted(expected)
