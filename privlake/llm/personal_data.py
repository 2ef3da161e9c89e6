"""Personal data in texts: exact formats, and more candidates by boosted trees.

Exact rules find e-mail addresses, IPv4 addresses, payment cards and telephone
numbers.  Generators then propose every other string that could be one of them,
overlapping ones too: addresses of both kinds with written-out or bracketed signs,
and long groups of digits.  Boosted trees judge a candidate by its format and its
surroundings.  They learn from the exact rules' own finds, also in other notations,
against digit groups that the rules turned down and ordinary words put together in
the same way; a threshold calibrated on rows kept apart selects what is added.
Exact finds always stay.

Defined results: a null text is empty and has no spans; spans are in code points,
their end exclusive; equal texts get equal spans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.boosting import Trees, fit_trees
from privlake.llm.labelled import sampled_ids
from privlake.llm.texts import plain_texts
from privlake.session import read_table

KINDS = ("email", "ip", "card", "phone")

#: Documents whose candidates the trees learn from, about.
TRAINING_ROWS = 8000

#: Least share of true ones among candidates that the threshold lets through.
PRECISION = 0.98

_MAILBOX_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
#: A match begins where a group of digits does, so long groups are read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}(?![A-Za-z0-9])")
#: A dot as people write it to keep addresses from being found.
_DOT = r"(?:(?<!\s)\s*+[(\[{<]\s*+(?:dot|\.)\s*+[)\]}>]\s*+|(?<!\s)\s++dot\s++|\.)"
#: What follows the mailbox of a written-out address.
_WRITTEN = re.compile(r"(?<!\s)(?:\s*+(?P<sign>[(\[{<])\s*+at\s*+[)\]}>]\s*+|\s++at\s++)"
                      rf"(?P<domain>[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++)", re.IGNORECASE)
_WRITTEN_IP = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?!\.?[0-9])", re.IGNORECASE)
_SIGNS = re.compile(r"[(\[{<]|dot", re.IGNORECASE)

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Search from each sign rather than from each word, bounded by the last find."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _MAILBOX_SIGNS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, 0
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))


def exact_spans(text: str) -> list[Span]:
    """Start, end and kind of what fits a format exactly, by start and kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(int(x[-9:]) <= 255 and len(x.lstrip("0")) < 4
                                                                    for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], x[2], x[1]))


def _written_emails(text: str) -> Iterator[Span]:
    """Addresses with a written-out at sign.  A bare "at" counts only before a
    domain whose dots are written out too, since "at example.com" is a place."""
    free = 0
    for m in _WRITTEN.finditer(text):
        start = m.start()
        while start > free and (text[start - 1].isalnum() or text[start - 1] in _MAILBOX_SIGNS):
            start -= 1
        free = m.end()
        if start < m.start() and (m["sign"] or _SIGNS.search(m["domain"])):
            yield start, m.end(), 0


def candidates(text: str) -> list[Span]:
    """Strings that might be personal data in some notation."""
    found = list(_written_emails(text))
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _WRITTEN_IP.finditer(text) if _SIGNS.search(m[0])]
        for m in _DIGITS.finditer(text):
            n = sum(map(str.isdigit, m[0]))
            if n >= 13:
                found.append((*m.span(), 2))
            if n <= 15:
                found.append((*m.span(), 3))
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a candidate, as numbers."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 24]
    groups = re.findall(r"[0-9]+", own)
    digits = "".join(groups)
    word = before.split()[-1] if before.split() else ""
    return [kind, len(own), len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
            len(set(digits)), own.count(" "), own.count("-"), own.count("."), own.count("("), own.count("/"),
            own[0] == "+", bool(digits) and luhn(digits), len(word), word.endswith((":", "=", "#")), word.isalpha(),
            max((int(g[:9]) for g in groups), default=0), len(_SIGNS.findall(own)),
            before[-1:].isalnum(), before[-1:] in ("-", ".", "/"), after[:1].isalnum(), after[:1] in ("-", "/"),
            sum(map(str.isdigit, before)), sum(map(str.isdigit, after))]


FEATURES = len(describe("+1 2", (0, 4, 3))) + 1


def ending(text: str, span: Span) -> str:
    """The last part of an address, such as a country's; empty for numbers."""
    return re.findall(r"[a-z0-9-]+", text[span[0]:span[1]].lower())[-1] if span[2] == 0 else ""


def other_notations(text: str, span: Span) -> list[tuple[str, Span]]:
    """The same data as people also write it, in its own surroundings; e-mail
    addresses also without their numbers and longer domains."""
    start, end, kind = span
    own = text[start:end]
    number = re.sub(r"[ -]", "", own)
    box, _, domain = re.sub(r"[._-]?[0-9]+", "", own).partition("@")
    names = [own, f"{box}@{domain}", f"{box}@{'.'.join(domain.split('.')[-2:])}"] if kind == 0 and box else [own]
    ways = {0: [name.replace("@", at).replace(".", dot) for name in names for at, dot in (
                ("(at)", "."), (" [at] ", " [dot] "), (" (AT) ", " (DOT) "), (" at ", " dot "))],
            1: ["[.]".join(own.rsplit(".", 1)), own.replace(".", "[.]"), own.replace(".", " dot ")],
            2: [number, re.sub(r"([0-9]{4})(?=[0-9])", r"\1-", number)],
            3: [own.lstrip("+"), own.lstrip("+").replace(" ", "-"), re.sub(r"[ ().]+", ".", own.lstrip("+"))]}
    return [_placed(text, start, end, way, kind) for way in ways[kind] if way != own]


def _placed(text: str, start: int, end: int, way: str, kind: int) -> tuple[str, Span]:
    """``way`` in place of a part of the text, with what stands around it."""
    before, after = text[max(0, start - 24):start], text[end:end + 24]
    return before + way + after, (len(before), len(before) + len(way), kind)


def harmless(text: str, span: Span) -> list[tuple[str, Span]]:
    """Ordinary words of the text, and numbers too large for an address, in the
    notations of a find of the same kind."""
    start, end, kind = span
    if kind == 1:
        parts = text[start:end].split(".")
        parts[start % 4] = str(256 + int(parts[start % 4][-3:]) % 700)
        return [_placed(text, start, end, sign.join(parts), 1) for sign in ("[.]", " dot ")]
    words = list(re.finditer(r"(?<![\w@.-])[a-z]{2,12}(?![\w@.-])", text[max(0, start - 400):end + 400]))
    at = max(0, start - 400)
    return [_placed(text, at + a.start(), at + c.end(), f"{a[0]} at {b[0]} dot {c[0]}", 0)
            for a, b, c in zip(words[::9], words[1::9], words[2::9])] if kind == 0 else []


@dataclass(frozen=True)
class Selector:
    """Trees that judge candidates, the chance from which one is added, and the
    endings of known addresses."""

    trees: Trees
    threshold: float
    endings: frozenset[str] = frozenset()

    def added(self, text: str, exact: list[Span]) -> list[Span]:
        """Candidates to add: apart from exact finds and each other, likeliest first."""
        taken = [x[:2] for x in exact]
        open_ = [c for c in candidates(text) if all(c[1] <= a or b <= c[0] for a, b in taken)]
        if not open_:
            return []
        chances = self.trees.probability(np.array([[*describe(text, c), ending(text, c) in self.endings] for c in open_], float))
        kept: list[Span] = []
        for chance, span in sorted(zip(chances.tolist(), open_), key=lambda x: (-x[0], x[1])):
            if chance >= self.threshold and all(span[1] <= a or b <= span[0] for a, b, _ in kept):
                kept.append(span)
        return kept


def fit_selector(documents: DataFrame, rows: int = TRAINING_ROWS) -> Selector:
    """Learn from the candidates of about ``rows`` documents."""

    @arrow_udf("array<struct<label: double, ending: string, values: array<double>>>")
    def examples(texts: pa.Array) -> pa.Array:
        found = []
        for text in plain_texts(texts):
            exact = exact_spans(text)
            good = [y for x in exact for y in [(text, x), *other_notations(text, x)]]
            bad = [(text, c) for c in candidates(text) if all(c[1] <= a or b <= c[0] for a, b, _ in exact)]
            bad += [y for x in exact for y in harmless(text, x)]
            found.append([{"label": label, "ending": ending(t, x), "values": list(map(float, describe(t, x)))}
                          for label, rows in ((1.0, good), (0.0, bad)) for t, x in rows])
        return pa.array(found, pa.list_(pa.struct([("label", pa.float64()), ("ending", pa.string()),
                                                   ("values", pa.list_(pa.float64()))])))

    ids = documents.where("doc_id is not null").select("doc_id")
    known = (documents.select("doc_id", "text").join(F.broadcast(sampled_ids(ids, rows)), "doc_id")
             .select("doc_id", F.explode(examples("text")).alias("example")).select("doc_id", "example.*").toPandas())
    known = known.assign(key=known["values"].map(tuple)).sort_values(["doc_id", "label", "ending", "key"])
    if known.empty:
        return Selector(fit_trees(np.zeros((0, FEATURES)), np.zeros(0)), 2.0)
    apart = (known["doc_id"] % 3 == 0).to_numpy()
    endings = frozenset(known["ending"][~apart & (known["label"] == 1)]) - {""}
    values = np.column_stack([known["label"], np.stack(known["values"]), known["ending"].isin(endings)]).astype(float)
    trees = fit_trees(values[~apart, 1:], values[~apart, 0], n_trees=40, depth=3)
    chances, labels = trees.probability(values[apart, 1:]), values[apart, 0]
    order = np.argsort(-chances, kind="stable")
    right = labels[order].cumsum() / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= PRECISION)
    return Selector(trees, max(0.5, float(chances[order[good[-1]]])) if len(good) else 2.0, endings)


def find_spans(selector: Selector):
    """A function of a text column: ``exact`` and ``added`` spans."""
    span = "array<struct<start: int, end: int, kind: int>>"
    made = pa.struct([("exact", kind := pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "end", "kind")]))),
                      ("added", kind)])
    named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]

    @arrow_udf(f"struct<exact: {span}, added: {span}>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in plain_texts(texts):
            exact = exact_spans(text)
            found.append({"exact": named(exact), "added": named(selector.added(text, exact))})
        return pa.array(found, made)

    return find


def redact(selector: Selector):
    """A function of a text column: the text with each span replaced by its
    kind in angle brackets; spans that overlap become one, named by the first.
    A null text stays null."""

    @arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            text, parts, at = value.as_py(), [], 0
            if text:
                exact = exact_spans(text)
                for start, end, kind in sorted(exact + selector.added(text, exact), key=lambda x: (x[0], x[2])):
                    if start >= at:
                        parts += [text[at:start], f"<{KINDS[kind]}>"]
                    at = max(at, end)
                text = "".join(parts) + text[at:]
            found.append(text)
        return pa.array(found, pa.string())

    return replace


def redact_documents(documents: DataFrame, selector: Selector) -> DataFrame:
    """The documents without personal data, and with their new length."""
    clean = documents.withColumn("text", redact(selector)("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and kind."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"),
                                                                 x["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    documents = read_table(spark, root, "documents")
    found = documents.select("doc_id", find_spans(fit_selector(documents))("text").alias("found"))
    count = lambda number: F.size(F.filter("found.exact", lambda x: x["kind"] == number)).cast("long")
    return found.select("doc_id", *(count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)),
                        F.sha2(_listed(F.col("found.exact")), 256).alias("base_sha256"),
                        _listed(F.concat("found.exact", "found.added")).alias("spans"))
