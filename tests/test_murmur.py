"""Kafka's default partitioner computed on the JVM side."""

from changelane.functions.murmur import kafka_partition, murmur2


def py_murmur2(data: bytes) -> int:
    n, m = len(data), 0x5BD1E995
    h = (0x9747B28C ^ n) & 0xFFFFFFFF
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    t, b = n % 4, n - n % 4
    if t >= 3:
        h ^= data[b + 2] << 16
    if t >= 2:
        h ^= data[b + 1] << 8
    if t >= 1:
        h ^= data[b]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h


# Published test vectors of the producer's murmur2 (signed 32-bit results).
VECTORS = {"21": -973932308, "foobar": -790332482, "a-little-bit-long-string": -985981536,
           "a-little-bit-longer-string": -1486304829, "abc": 479470107,
           "lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971}


def test_published_vectors():
    for text, want in VECTORS.items():
        got = py_murmur2(text.encode())
        assert (got - (1 << 32) if got >= 1 << 31 else got) == want


def test_spark_matches_python(spark):
    keys = list(VECTORS) + ["", "a", "ab", "abc", "student_100000001", "学生😊", "order_null", "x" * 301]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for r in df.select("key", murmur2("key").alias("h"), kafka_partition("key", 12).alias("p")).collect():
        ref = py_murmur2(r.key.encode())
        assert r.h == ref
        assert r.p == (ref & 0x7FFFFFFF) % 12


def test_partition_balance_matches_python(spark, odd_dir):
    from collections import defaultdict

    from changelane.plans import jobs

    keyed = jobs.assign_keys_job(spark, odd_dir).collect()
    per = defaultdict(lambda: defaultdict(int))
    size = defaultdict(int)
    for r in keyed:
        p = (py_murmur2(r.key.encode()) & 0x7FFFFFFF) % 12
        per[p][r.key] += 1
        size[p] += len(("null" if r.value is None else r.value).encode("utf-8"))
    want = {p: (sum(k.values()), len(k), size[p], max(k.values()) / sum(k.values())) for p, k in per.items()}
    got = {r.partition: (r.events, r.distinct_keys, r.bytes, r.top_share) for r in jobs.partition_balance_job(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for p in want:
        assert got[p][:3] == want[p][:3] and abs(got[p][3] - want[p][3]) < 1e-12


def test_kafka_records_round_trip(spark, odd_dir):
    from collections import Counter

    from changelane.plans import jobs

    recs = jobs.kafka_records_job(spark, odd_dir).collect()
    assert {r.topic for r in recs} == {"crm_changes"}
    got = Counter((bytes(r.key).decode("utf-8"), bytes(r.value).decode("utf-8")) for r in recs)
    want = Counter((r.key, "null" if r.value is None else r.value) for r in jobs.assign_keys_job(spark, odd_dir).collect())
    assert got == want
