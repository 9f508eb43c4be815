"""Column functions on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date_or_original, lenient_dmy_date
from quayside.functions.digests import hex_digest, sha256_bytes
from quayside.functions.fields import join_fields, replace_field_at, split_fields
from quayside.functions.integers import parse_long
from quayside.functions.powers import PowersModulo
from quayside.functions.rsa import PublicKey, current_public_key, encrypt_block, rsa_encrypt


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_fields_follows_plain_comma_split(spark):
    lines = ["a,,b,,", ",,,", "", ",a", '"1,234.50",x', " a , b ", None, "a"]
    got = one_col(spark, lines, split_fields)
    assert got == [["a", "", "b"], [], [""], ["", "a"], ['"1', '234.50"', "x"], [" a ", " b "], None, ["a"]]


def test_replace_field_at_rejoins_without_trailing_commas(spark):
    got = one_col(
        spark,
        ["1,7,9.50,25/12/21,F", "1,,,x,,", "a,b", "a,b,c"],
        lambda c: join_fields(replace_field_at(split_fields(c), 1, F.lit("*"))),
    )
    assert got == ["1,*,9.50,25/12/21,F", "1,*,,x", "a,*", "a,*,c"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("007", 7),
        ("+5", 5),
        ("-12", -12),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None),
        ("", None),
        (" 5", None),
        ("5 ", None),
        ("5.0", None),
        ("9-8", None),
        ("1e3", None),
        ("+", None),
        ("١٢", None),  # Arabic-Indic digits are not ASCII digits
        ("12345678901234567890", None),
        (None, None),
    ],
)
def test_parse_long_is_strict(spark, text, expected):
    assert one_col(spark, [text], parse_long) == [expected]


# Expected values for a lenient day/month/year parser with a sliding window of
# two-digit years starting 80 years before the run date.
DATE_CASES_2027_01_09 = [
    ("25/12/21", "2021-12-25"),
    ("5/1/21", "2021-01-05"),
    ("25/12/2021", "2021-12-25"),
    ("1/1/5", "0005-01-01"),
    ("29/02/00", "2000-02-29"),
    ("01/01/95", "1995-01-01"),
    ("09/01/47", "2047-01-09"),
    ("10/01/47", "1947-01-10"),
    ("31/02/21", "2021-03-03"),
    ("00/01/21", "2020-12-31"),
    ("-1/01/21", "2020-12-30"),
    ("15/13/21", "2022-01-15"),
    ("12/25/21", "2023-01-12"),
    ("2021/12/25", "2031-06-13"),
    ("25/ 12/21", "2021-12-25"),
    ("25/12/21 10:30", "2021-12-25"),
    ("\t25/12/21", "2021-12-25"),
]
UNPARSED = ["25 /12/21", "2021-12-25", '"25/12/21"', "Date", "", "n/a", "unknown", "25/12/", "25/12/20211", "25-12-21"]


def test_lenient_dates_match_the_documented_cases(spark):
    values = [c[0] for c in DATE_CASES_2027_01_09] + UNPARSED
    got = one_col(spark, values, lambda c: iso_date_or_original(c, "2027-01-09"))
    assert got == [c[1] for c in DATE_CASES_2027_01_09] + UNPARSED


def test_century_window_edges(spark):
    # as_of 2027-01-01: two-digit years land in 1947..2046; 1947-01-01 itself moves on.
    got = one_col(
        spark,
        ["01/01/47", "02/01/47", "31/12/46", "00/01/47", "01/01/48"],
        lambda c: lenient_dmy_date(c, dt.date(2027, 1, 1)),
    )
    assert got == [dt.date(2047, 1, 1), dt.date(1947, 1, 2), dt.date(2046, 12, 31), dt.date(2046, 12, 31), dt.date(1948, 1, 1)]


def test_date_rewrite_is_idempotent(spark):
    values = [c[0] for c in DATE_CASES_2027_01_09] + UNPARSED
    once = one_col(spark, values, lambda c: iso_date_or_original(c, "2027-01-09"))
    twice = one_col(spark, once, lambda c: iso_date_or_original(c, "2027-01-09"))
    assert once == twice


@pytest.mark.parametrize(
    "text,expected",
    [
        ("", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"),
        ("abc", "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"),
        ("é", "4a99557e4033c3539de2eb65472017cad5f9557f7a0625a09f1c3f6e2ba69c4c"),
        ("Customer#000000015", "ca8fd90e748306f98fc05c6f116bfbfb06f710829a9bc749e13c447c5645c4a"),
        ("Customer#000000096", "6327f6a78b92f36b55448d3143fba9d910f319c7a83c0ceffa9945af1c0bff"),
        (None, None),
    ],
)
def test_hex_digest_cuts_leading_zeros_to_32(spark, text, expected):
    assert one_col(spark, [text], hex_digest) == [expected]


def test_hex_digest_against_python_for_many_values(spark):
    values = [f"value-{i}" for i in range(3000)]
    got = one_col(spark, values, hex_digest)
    want = []
    for v in values:
        h = format(int(hashlib.sha256(v.encode()).hexdigest(), 16), "x")
        want.append(h.rjust(32, "0"))
    assert got == want
    assert any(len(g) < 64 for g in got)
    full = one_col(spark, values[:50], lambda c: hex_digest(c, 64))
    assert full == [hashlib.sha256(v.encode()).hexdigest() for v in values[:50]]


def test_sha256_bytes(spark):
    got = one_col(spark, ["abc", "", None], sha256_bytes)
    assert [bytes(g) if g is not None else None for g in got] == [
        hashlib.sha256(b"abc").digest(),
        hashlib.sha256(b"").digest(),
        None,
    ]


# A throwaway RSA key built at test time from two fixed primes of 1024 bits.
def _test_key():
    import random

    rng = random.Random(7)

    def is_probable_prime(n):
        if n < 2:
            return False
        for p in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29):
            if n % p == 0:
                return n == p
        d, s = n - 1, 0
        while d % 2 == 0:
            d //= 2
            s += 1
        for _ in range(20):
            a = rng.randrange(2, n - 1)
            x = pow(a, d, n)
            if x in (1, n - 1):
                continue
            for _ in range(s - 1):
                x = pow(x, 2, n)
                if x == n - 1:
                    break
            else:
                return False
        return True

    def prime(bits):
        while True:
            c = rng.getrandbits(bits) | (1 << (bits - 1)) | 1
            if is_probable_prime(c):
                return c

    e = 65537
    while True:
        p, q = prime(1024), prime(1024)
        phi = (p - 1) * (q - 1)
        if p != q and phi % e and (p * q).bit_length() == 2048:
            return p * q, e, pow(e, -1, phi)


def _decrypt(cipher: bytes, n: int, d: int) -> bytes:
    em = pow(int.from_bytes(cipher, "big"), d, n).to_bytes(256, "big")
    assert em[:2] == b"\x00\x02"
    sep = em.index(b"\x00", 2)
    assert sep >= 10
    return em[sep + 1 :]


@pytest.fixture(scope="module")
def rsa_key():
    return _test_key()


def test_rsa_round_trip_and_randomness(spark, rsa_key):
    n, e, d = rsa_key
    key = PublicKey(1, n, e)
    values = ["", "A twenty-five byte string", "x" * 245, "é" * 122, None, "same", "same"]
    got = one_col(spark, values, lambda c: rsa_encrypt(c, key))
    for v, c in zip(values, got):
        if v is None:
            assert c is None
            continue
        assert len(c) == 256
        assert _decrypt(bytes(c), n, d) == v.encode()
    assert got[-1] != got[-2]


@pytest.mark.parametrize("bits,exponent", [(64, 3), (1000, 65537), (2048, 65537), (2048, 6)])
def test_powers_of_a_batch_equal_single_ones(bits, exponent):
    import random

    rng = random.Random(bits)
    modulus = rng.getrandbits(bits) | 1 << bits - 1 | 1
    numbers = [0, 1, 2, modulus - 2, modulus - 1, *(rng.randrange(modulus) for _ in range(300))]
    powers = PowersModulo(exponent, modulus)
    assert powers(numbers) == [pow(x, exponent, modulus) for x in numbers]
    assert powers([]) == []


def test_rsa_keeps_values_and_nulls_of_a_batch_in_place(spark, rsa_key):
    n, e, d = rsa_key
    values = [None if i % 7 == 0 else f"name {i % 50}" for i in range(600)]
    encrypt = rsa_encrypt(F.col("v"), PublicKey(1, n, e))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").coalesce(1)
    got = {r.i: r.c for r in df.select("i", encrypt.alias("c")).collect()}
    assert [got[i] is None for i in range(600)] == [v is None for v in values]
    assert all(_decrypt(bytes(got[i]), n, d) == values[i].encode() for i in range(0, 600, 5) if values[i])
    assert len({bytes(c) for c in got.values() if c}) == sum(v is not None for v in values)


def test_rsa_rejects_values_over_the_byte_limit(spark, rsa_key):
    n, e, _ = rsa_key
    key = PublicKey(1, n, e)
    with pytest.raises(ValueError):
        encrypt_block(("é" * 123).encode(), key)
    with pytest.raises(Exception, match="exceeds"):
        one_col(spark, ["é" * 123], lambda c: rsa_encrypt(c, key))


def test_current_key_is_latest_unretired(spark):
    keys = spark.createDataFrame(
        [
            (1, "0f", 3, "aa", dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)),
            (2, "11", 3, "bb", dt.datetime(2026, 1, 1), None),
            (3, "13", 5, "cc", dt.datetime(2026, 6, 1), None),
        ],
        "key_id long, modulus_hex string, public_exponent long, private_exponent_hex string, created_at timestamp, retired_at timestamp",
    )
    key = current_public_key(keys)
    assert (key.key_id, key.modulus, key.exponent) == (3, 0x13, 5)


def test_command_line_hash_and_encrypt(spark, rsa_key, scratch):
    from quayside.__main__ import run
    from quayside.session import unique_name

    n, e, d = rsa_key
    source = unique_name("cli_people")
    # Rows and key made up for the test.
    spark.createDataFrame([("Ana", 98765), (None, None)], "name string, phone long").write.saveAsTable(source)
    keys = f"{scratch}/keys"
    spark.createDataFrame(
        [(7, format(n, "x"), e, format(d, "x"), dt.datetime(2026, 1, 1), None)],
        "key_id long, modulus_hex string, public_exponent long, private_exponent_hex string, "
        "created_at timestamp, retired_at timestamp",
    ).write.parquet(keys)
    hashed = unique_name("cli_hashed")
    run(["hash", "--table", source, "--columns", "name,phone", "--target", hashed], spark)
    got = sorted(map(tuple, spark.table(hashed).collect()), key=repr)
    assert got == sorted([(hashlib.sha256(b"Ana").hexdigest().lstrip("0").rjust(32, "0"),
                           hashlib.sha256(b"98765").hexdigest().lstrip("0").rjust(32, "0")), (None, None)], key=repr)
    encrypted = unique_name("cli_encrypted")
    out = run(["encrypt", "--table", source, "--columns", "name,phone", "--keys", keys, "--target", encrypted], spark)
    assert out["key_id"] == 7
    rows = spark.table(encrypted).collect()
    plain = sorted(((None if r.name_enc is None else _decrypt(bytes(r.name_enc), n, d),
                    None if r.phone_enc is None else _decrypt(bytes(r.phone_enc), n, d)) for r in rows if r.key_id == 7), key=repr)
    assert plain == sorted([(b"Ana", b"98765"), (None, None)], key=repr)


def test_current_key_respects_as_of(spark):
    keys = spark.createDataFrame(
        [
            (2, "11", 3, dt.datetime(2026, 1, 1), None),
            (3, "13", 5, dt.datetime(2026, 6, 1), None),
        ],
        "key_id long, modulus_hex string, public_exponent long, created_at timestamp, retired_at timestamp",
    )
    assert current_public_key(keys, as_of=dt.datetime(2026, 3, 1)).key_id == 2
    assert current_public_key(keys).key_id == 3


def test_encrypt_columns_in_a_stream(spark, rsa_key, scratch):
    from quayside.plans.protect import encrypt_columns

    n, e, d = rsa_key
    src = f"{scratch}/src"
    spark.createDataFrame([("x",), ("y",)], "v string").write.parquet(src)
    stream = spark.readStream.schema("v string").parquet(src)
    out = encrypt_columns(stream, ["v"], PublicKey(9, n, e))
    q = out.writeStream.format("memory").queryName("enc_stream").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.table("enc_stream").collect()
    assert sorted(_decrypt(bytes(r.v_enc), n, d) for r in rows) == [b"x", b"y"]
