"""Personal-data masks as native Spark column expressions.

Each mask maps NULL to NULL and returns a string.  The rules follow Brazil's
data-protection practice for the person feed:

* ``mask_cpf``          personal tax id: with exactly 11 ASCII digits show only
                        digits 7-9 as ``***.***.789-**``; otherwise the value is
                        returned unchanged (it stays in clear - see the
                        ``cpf_passthrough`` report).
* ``mask_cnpj``         company tax id: every decimal digit of any script
                        becomes ``*``, other characters stay.
* ``pseudonymize_name`` ``ID_`` + first 8 hex characters of SHA-256 (UTF-8).
* ``hash_email``        full lower-case hex SHA-256 (UTF-8).
* ``mask_phone``        11 ASCII digits -> ``(DD) ****-NNNN``; 10 -> ``(DD) ***-NNNN``;
                        anything else as ``mask_cnpj``.
* ``band_amount``       money text -> band label; unreadable text -> NULL.

Hashes are unsalted and the input is not normalised, so equal pseudonyms
need byte-equal input; never use a pseudonym as a unique key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from privlake.functions.columns import as_column

ANY_SCRIPT_DIGIT = r"\p{Nd}"
NON_ASCII_DIGIT = "[^0-9]"


def _text(c: Column | str) -> Column:
    return as_column(c).cast("string")


def ascii_digits(c: Column | str) -> Column:
    """The ASCII digits of a value, in order."""
    return F.regexp_replace(_text(c), NON_ASCII_DIGIT, "")


def mask_cpf(c: Column | str, strict: bool = False) -> Column:
    """Values without exactly 11 ASCII digits stay in clear, unless ``strict``,
    which stars every digit of them (as ``mask_cnpj``)."""
    s = _text(c)
    d = ascii_digits(s)
    fallback = mask_cnpj(s) if strict else s
    return F.when(F.length(d) == 11,
                  F.concat(F.lit("***.***."), F.substring(d, 7, 3), F.lit("-**"))).otherwise(fallback)


def mask_cnpj(c: Column | str) -> Column:
    return F.regexp_replace(_text(c), ANY_SCRIPT_DIGIT, "*")


def pseudonymize_name(c: Column | str, salt: str | None = None, length: int = 8) -> Column:
    s = _text(c)
    if salt:
        s = F.concat(F.lit(salt), s)
    return F.concat(F.lit("ID_"), F.substring(F.sha2(s, 256), 1, length))


def hash_email(c: Column | str, salt: str | None = None) -> Column:
    s = _text(c)
    if salt:
        s = F.concat(F.lit(salt), s)
    return F.sha2(s, 256)


def mask_phone(c: Column | str) -> Column:
    s = _text(c)
    d = ascii_digits(s)
    area = F.substring(d, 1, 2)
    last4 = F.substring(d, -4, 4)
    return (F.when(F.length(d) == 11, F.concat(F.lit("("), area, F.lit(") ****-"), last4))
            .when(F.length(d) == 10, F.concat(F.lit("("), area, F.lit(") ***-"), last4))
            .otherwise(mask_cnpj(s)))


# White space that a decimal-number reader strips from both ends: ASCII
# controls \t \n \v \f \r, the separators U+001C-U+001F, space, and the
# Unicode spaces U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DIGITS = r"[0-9](?:_?[0-9])*"
# Optional sign; digits with optional fraction, or a bare fraction; optional
# exponent; single underscores only between digits.
_DECIMAL = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_SPECIAL = r"[+-]?(?:[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)"
NUMBER_TEXT = rf"^{_WS}*(?:{_DECIMAL}|{_SPECIAL}){_WS}*$"

# Inclusive upper bounds of the money bands and their labels; above the last
# bound (and NaN) is '10000+'.
AMOUNT_BANDS = (
    (0, "0"),
    (100, "1-100"),
    (500, "101-500"),
    (1000, "501-1000"),
    (2000, "1001-2000"),
    (5000, "2001-5000"),
    (10000, "5001-10000"),
)
TOP_BAND = "10000+"


def parse_amount(c: Column | str) -> Column:
    """Read money text as a double, or NULL when it is not a plain number.

    Accepted: surrounding white space, optional sign, digits with an optional
    decimal point and exponent, single underscores between digits, and
    ``nan``/``inf``/``infinity`` in any case.  Decimal commas, thousands
    separators, currency signs and empty text give NULL.
    """
    s = _text(c)
    core = F.regexp_replace(F.regexp_replace(s, rf"^{_WS}+|{_WS}+$", ""), "_", "")
    low = F.lower(core)
    special = (F.when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
               .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
               .when(low.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf"))))
    return F.when(s.rlike(NUMBER_TEXT), F.coalesce(special, core.try_cast("double")))


def band_of(value: Column) -> Column:
    """Band label of a numeric amount; NaN and +infinity fall in the top band."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in AMOUNT_BANDS:
        expr = expr.when(value <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def band_amount(c: Column | str) -> Column:
    return band_of(parse_amount(c))


# Mask kinds accepted by a masking policy: the stored policy names (Portuguese)
# and English aliases, each mapped to its column mask.
MASK_KINDS = {
    "cpf": mask_cpf,
    "cnpj": mask_cnpj,
    "nome": pseudonymize_name,
    "email": hash_email,
    "telefone": mask_phone,
    "financeiro": band_amount,
}
ENGLISH_KIND_ALIASES = {
    "tax_id": "cpf",
    "company_tax_id": "cnpj",
    "name": "nome",
    "phone": "telefone",
    "amount": "financeiro",
}
