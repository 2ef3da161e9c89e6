"""Personal-data masks and masking policies."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from privlake.functions import masking as mk
from privlake.operators import policy as pol

# Made-up identifiers for the tests; none is a real person's data.
MASK_CASES = [
    (mk.mask_cpf, "123.456.789-00", "***.***.789-**"),
    (mk.mask_cpf, "12345678900", "***.***.789-**"),
    (mk.mask_cpf, "1234567890", "1234567890"),
    (mk.mask_cpf, "N/A", "N/A"),
    (mk.mask_cpf, "١٢٣.٤٥٦.٧٨٩-٠٠", "١٢٣.٤٥٦.٧٨٩-٠٠"),
    (mk.mask_cnpj, "12.345.678/0001-90", "**.***.***/****-**"),
    (mk.mask_cnpj, "1٢-3", "**-*"),
    (mk.pseudonymize_name, "João Silva", "ID_052b7817"),
    (mk.pseudonymize_name, "Tavina Morvel Brizó", "ID_ebe06344"),
    (mk.hash_email, "joao@email.com", "f559260f3aaf4d5ab5faafd49af831362cdc6bc1808ed87d7d79c7ac1dca0deb"),
    (mk.hash_email, "tavina.morvel@mail.example",
     "70de64b37518003998a0ff901afead7202a1a07ebff0186d757101656958eda2"),
    (mk.mask_phone, "(11) 99999-9999", "(11) ****-9999"),
    (mk.mask_phone, "(11) 3333-4444", "(11) ***-4444"),
    (mk.mask_phone, "+55 11 99999-9999", "+** ** *****-****"),
    (mk.mask_phone, "1234", "****"),
]

BAND_CASES = [
    ("-5", "0"), ("0", "0"), ("0.5", "1-100"), ("100", "1-100"), ("100.01", "101-500"),
    ("1000", "501-1000"), ("1500.00", "1001-2000"), ("5000", "2001-5000"), ("10000", "5001-10000"),
    ("10000.01", "10000+"), ("nan", "10000+"), ("1,5", None), ("1_000", "501-1000"),
    ("  250 ", "101-500"), ("R$ 10.00", None), ("1.234,56", None), ("", None), ("inf", "10000+"),
    ("-Infinity", "0"), ("1e3", "501-1000"), (".5", "1-100"), ("5.", "1-100"), ("1__0", None),
    ("_1", None), ("1d", None), ("0x10", None), ("+7", "1-100"), ("NaN", "10000+"),
]


def test_mask_examples(spark):
    df = spark.createDataFrame([(v,) for _, v, _ in MASK_CASES], "v string")
    for fn, value, expected in MASK_CASES:
        got = df.where(df.v == value).select(fn("v")).first()[0]
        assert got == expected, (fn.__name__, value, got)


def test_decomposed_name_gives_other_pseudonym(spark):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", "Tavina Morvel Brizó")
    df = spark.createDataFrame([(decomposed,)], "v string")
    assert df.select(mk.pseudonymize_name("v")).first()[0] == "ID_9cfb47e3"


def test_amount_bands(spark):
    df = spark.createDataFrame([(v,) for v, _ in BAND_CASES], "v string")
    got = dict(df.select("v", mk.band_amount("v").alias("b")).collect())
    for value, band in BAND_CASES:
        assert got[value] == band, value


def _python_band(text):
    try:
        v = float(text)
    except ValueError:
        return None
    for bound, label in mk.AMOUNT_BANDS:
        if v <= bound:
            return label
    return mk.TOP_BAND


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-20000, 20000).map(str),
    st.text(alphabet="0123456789._-+eE ,", max_size=8)), min_size=1, max_size=10))
def test_amount_parse_matches_python_float(spark, values):
    values = [v for v in values if v.isascii()]
    if not values:
        return
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", mk.band_amount("v").alias("b")).collect()
    for r in got:
        assert r.b == _python_band(r.v), r.v


def test_masks_keep_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    row = df.select(*[fn("v") for fn in mk.MASK_KINDS.values()]).first()
    assert all(v is None for v in row)


def test_masks_are_native_expressions(spark):
    df = spark.createDataFrame([("1",)], "v string").select(*[fn("v") for fn in mk.MASK_KINDS.values()])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=10))
def test_hash_and_cnpj_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", mk.hash_email("v").alias("h"), mk.mask_cnpj("v").alias("c")).collect()
    for r in rows:
        assert r.h == hashlib.sha256(r.v.encode("utf-8")).hexdigest()
        assert len(r.c) == len(r.v)


def test_policy_skips_unknown_entries(spark):
    df = spark.createDataFrame([("Ana", "a@x", "x")], "full_name string, email string, other string")
    out = pol.apply_mask_policy(df, [("Email", "email"), ("birth_date", "cpf"), ("other", "endereco"),
                                     ("full_name", "nome")])
    r = out.first()
    assert r.email == "a@x" and r.other == "x" and r.full_name.startswith("ID_")
    same = pol.apply_mask_policy(df, [("nope", "cpf")])
    assert same.collect() == df.collect()
    with pytest.raises(pol.PolicyError):
        pol.apply_mask_policy(df, [("nope", "cpf")], strict=True)


def test_policy_entries_from_table(spark):
    table = spark.createDataFrame(
        [("p", "cpf", "cpf", True), ("p", "amount", "financeiro", False), ("q", "email", "email", True)],
        "policy_name string, column_name string, kind string, enabled boolean")
    assert pol.policy_entries(table) == {"p": [("cpf", "cpf")], "q": [("email", "email")]}


def test_privacy_audit_counts_clear_values(spark):
    from privlake.plans.quality_reports import privacy_audit

    # Made-up person rows: one masked, one left in clear.
    df = spark.createDataFrame(
        [("ID_0123abcd", "a" * 64, "***.***.789-**", "**.***", "(11) ****-9999", "1-100"),
         ("Ana Reis", "ana@x.test", "1234567890", "12.3", "11 9999", "12.5")],
        "full_name string, email string, cpf string, cnpj string, phone string, amount string")
    got = {r.column_name: (r.n_values, r.n_clear) for r in privacy_audit(df).collect()}
    assert got == {c: (2, 1) for c in ("full_name", "email", "cpf", "cnpj", "phone", "amount")}


def test_strict_cpf_stars_values_left_in_clear(spark):
    # Made-up tax ids for the test.
    df = spark.createDataFrame([("1234567890",), ("123.456.789-00",), ("N/A",)], "v string")
    got = [r[0] for r in df.select(mk.mask_cpf("v", strict=True)).collect()]
    assert got == ["**********", "***.***.789-**", "N/A"]


def _python_phone(text):
    import unicodedata

    d = "".join(ch for ch in text if ch in "0123456789")
    if len(d) == 11:
        return f"({d[:2]}) ****-{d[-4:]}"
    if len(d) == 10:
        return f"({d[:2]}) ***-{d[-4:]}"
    return "".join("*" if unicodedata.category(ch) == "Nd" else ch for ch in text)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789()+- ٢٣x", max_size=16), min_size=1, max_size=12))
def test_phone_mask_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", mk.mask_phone("v").alias("m")).collect():
        assert r.m == _python_phone(r.v), r.v


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.-/ ٢A", max_size=16), min_size=1, max_size=12))
def test_cpf_mask_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", mk.mask_cpf("v").alias("m")).collect():
        d = "".join(ch for ch in r.v if ch in "0123456789")
        assert r.m == (f"***.***.{d[6:9]}-**" if len(d) == 11 else r.v), r.v
