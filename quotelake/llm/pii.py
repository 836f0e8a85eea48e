"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Kinds: email, IP address, payment card (Luhn), phone number with country code, IBAN
(mod 97) and phone numbers without country code. The last kind looks like many other
numbers, so it counts only with a word such as "call" or "mobile" close by.

All steps are SQL expressions on one row; nothing is shuffled. Positions are in code
points. The patterns use possessive repeats and anchored starts. They match what the
plain patterns match, but take time in proportion to the text even on long runs of one
kind of character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
# Kind: pattern, text that any match contains (None: no such text), check on the match
# ``m`` with value ``m.v``, score without context, words that raise the score when they stand nearby.
KINDS: dict[str, tuple[str, str | None, str, float, str]] = {
    "email": (
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        "@",
        "true",
        0.9,
        "mail|contact|write",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        r"forall(split(m.v, '[.]'), x -> length(trim(leading '0' from x)) <= 3"
        r" and cast(right(concat('0', x), 3) as int) <= 255)",
        0.6,
        "ip|address|host|server|login",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        None,
        "length(translate(m.v, ' -', '')) between 12 and 19 and luhn_check(translate(m.v, ' -', ''))",
        0.7,
        "card|visa|credit|debit|payment",
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        "length(translate(m.v, '+ ().-', '')) between 9 and 15",
        0.7,
        "phone|call|tel|mobile|fax",
    ),
    "iban": (
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        None,
        "aggregate(filter(split(concat(substr(translate(m.v, ' ', ''), 5), left(m.v, 4)), ''), c -> c != ''), 0,"
        " (a, c) -> if(c <= '9', a * 10 + ascii(c) - 48, a * 100 + ascii(c) - 55) % 97) = 1",
        0.9,
        "iban|account|bank",
    ),
    "local_phone": (
        r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        None,
        "true",
        0.4,
        "phone|call|tel|mobile|fax",
    ),
}
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40

# Pieces of the text in turn outside and inside a match, to the matches' positions.
_POSITIONS = """
aggregate(_pii_pieces, named_struct('at', 0, 'inside', false, 'found', cast(array() as array<struct<start:int,end:int>>)),
  (s, p) -> named_struct('at', s.at + length(p), 'inside', not s.inside, 'found',
    if(s.inside, concat(s.found, array(named_struct('start', s.at, 'end', s.at + length(p)))), s.found)),
  s -> s.found)
"""


def _spans(frame: DataFrame, kind: str, rank: int) -> DataFrame:
    """Adds column ``_pii_<kind>``: the kind's confirmed spans, in order, with their scores."""
    pattern, always, check, base, words = KINDS[kind]
    mark = "\x01"
    marked = F.regexp_replace("_pii_text", F.lit(pattern), F.lit(f"{mark}$0{mark}"))
    if always:
        marked = F.when(F.contains("_pii_text", F.lit(always)), marked)
    near = (
        f"lower(concat(right(_pii_pieces[2 * i], {CONTEXT_CHARS}), ' ', left(_pii_pieces[2 * i + 2], {CONTEXT_CHARS})))"
        f" rlike '\\\\b({words})'"
    )
    scored = (
        f"transform(_pii_found, (m, i) -> named_struct('start', m.start, 'rank', {rank}, 'kind', '{kind}', 'end', m.end,"
        f" 'score', round({base}D + if({near}, {CONTEXT_BONUS}D, 0D), 2), 'v', _pii_pieces[2 * i + 1]))"
    )
    confirmed = f"filter({scored}, m -> m.score >= {MIN_SCORE} and {check})"
    return (
        frame.withColumn("_pii_pieces", F.when(F.contains(marked, F.lit(mark)), F.split(marked, mark)))
        .withColumn("_pii_found", F.expr(_POSITIONS))
        .withColumn(
            f"_pii_{kind}",
            F.expr(
                f"coalesce(transform({confirmed}, m -> named_struct('start', m.start, 'rank', m.rank, 'kind', m.kind,"
                " 'end', m.end, 'score', m.score)), array())"
            ),
        )
        .drop("_pii_pieces", "_pii_found")
    )


def find_pii(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """The rows with ``out``: an array of (start, rank, kind, end, score) in text order.

    ``end`` is exclusive. Spans of one kind never overlap; spans of two kinds may. A null
    or empty text has no spans. Repeated rows are judged one by one. A column named
    like ``out`` is replaced; names that begin with ``_pii_`` are kept for this module.
    """
    # U+0001 marks matches below, so it must not occur in the text itself.
    found = docs.withColumn("_pii_text", F.coalesce(F.replace(text, F.lit("\x01"), F.lit("\x02")), F.lit("")))
    for rank, kind in enumerate(KINDS):
        found = _spans(found, kind, rank)
    spans = F.array_sort(F.concat(*[F.col(f"_pii_{kind}") for kind in KINDS]))
    return found.withColumn(out, spans).drop("_pii_text", *[f"_pii_{kind}" for kind in KINDS])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans give one replacement each, and no character of either is left.
    Rows without personal data keep their text, null texts included.
    """
    cut = f"""
    aggregate(_pii_spans, named_struct('at', 0, 'out', ''),
      (s, m) -> named_struct('at', greatest(s.at, m.end), 'out', concat(s.out,
        substr(`{text}`, s.at + 1, greatest(m.start - s.at, 0)), '[', upper(m.kind), ']')),
      s -> concat(s.out, substr(`{text}`, s.at + 1)))
    """
    found = find_pii(docs, text, "_pii_spans")
    return found.withColumn(text, F.when(F.size("_pii_spans") > 0, F.expr(cut)).otherwise(F.col(text))).select(*docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
