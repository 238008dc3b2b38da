"""Secrets in texts: known credential shapes, and values that would be hard to guess.

Three shapes are matched directly: assignments to a credential name, access
key ids and long hexadecimal strings.  Beyond them, every value in a credential
context ("passphrase is ...", "auth: ...") is priced: a dynamic program cuts it
into dictionary words, dates, repeats, keyboard walks and brute-force spans so
that guessing all spans takes as few guesses as possible.  Values whose cheapest
cut is still expensive are reported; placeholders such as ``changeme`` are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carteira.llm.lookup import Spans

KINDS = ("assign", "access", "hex", "credential")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A credential's name, also after a prefix (DB_PASSWORD, dbPassword), and its value.
CONTEXT = re.compile(
    r"""(?:(?<![A-Za-z0-9])|(?-i:(?<=[a-z])(?=[A-Z])))(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|secret|auth)[_-]?key|auth|authorization|bearer|credentials?)["']?\x20{0,3}(?:[:=]|=>|\x20is\x20)\x20{0,3}["']?([^\s"'<>,;]{6,})""",
    re.IGNORECASE | re.ASCII,
)
#: The same context for a quick search of whole columns.
CONTEXT_ANYWHERE = r"""(?i)(pass(word|wd|phrase|code)|pwd|secret|token|key|auth|authorization|bearer|credentials?)["']? *([:=]|is )"""

KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
#: Passwords that every guesser tries first, most common first.
COMMON = ("password", "123456", "qwerty", "admin", "welcome", "letmein", "changeme", "secret", "default", "example", "test", "guest", "root", "master", "dragon", "monkey", "iloveyou", "placeholder", "yourpassword", "xxxx")
LOOKALIKES = str.maketrans("@4301$57", "aaeolsst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LONGEST_WORD = 20
SPAN_COST = math.log10(2)


@cache
def word_ranks(path: str) -> dict[str, int]:
    """Rank of each whole word in a vocabulary that marks word ends, common passwords before all others."""
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    words = sorted((number, token[:-4]) for token, number in vocabulary.items() if token.endswith("</w>") and len(token) > 6 and token[:-4].isalpha())
    ranks = {word: rank for rank, (_, word) in enumerate(words, len(COMMON) + 1)}
    return ranks | {word: rank for rank, word in enumerate(COMMON, 1)}


@cache
def neighbours() -> frozenset[str]:
    """Pairs of keys side by side on a keyboard row, or of letters in the alphabet, either way."""
    return frozenset(pair for row in KEY_ROWS for a, b in zip(row, row[1:], strict=False) for pair in (a + b, b + a))


def character_cost(character: str) -> float:
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes."""
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    spans: dict[int, list[tuple[int, float]]] = {}
    for match in DATE.finditer(value):
        spans.setdefault(match.end(), []).append((match.start(), 2.0 if len(match[0]) == 4 else math.log10(365 * 100)))
    best, walk, repeat = [0.0], 0, dict.fromkeys((1, 2, 3, 4), 0)
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + character_cost(value[end - 1])
        walk = walk + 1 if end > 1 and lower[end - 2 : end] in neighbours() else 0
        if walk >= 2:
            cost = min(cost, best[end - walk - 1] + math.log10(47 * 2 * (walk + 1)) + SPAN_COST)
        for period in repeat:
            repeat[period] = repeat[period] + 1 if end > period and value[end - 1] == value[end - 1 - period] else 0
            if repeat[period] >= max(2, period):
                start = end - repeat[period] - period
                unit = sum(map(character_cost, value[start : start + period]))
                cost = min(cost, best[start] + unit + math.log10((end - start) / period) + SPAN_COST)
        for start, price in spans.get(end, ()):
            cost = min(cost, best[start] + price + SPAN_COST)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            rank, disguise = ranks.get(lower[start:end]), 0.0
            if rank is None:
                rank, disguise = ranks.get(plain[start:end]), 1.0
            if rank is not None:
                capitals = 0.0 if value[start:end] == lower[start:end] else SPAN_COST
                cost = min(cost, best[start] + math.log10(rank) + disguise * SPAN_COST + capitals + SPAN_COST)
        best.append(cost)
    return best[-1]


def secret_spans(text: str, ranks: dict[str, int], least_cost: float) -> list[dict]:
    """All secrets of a text in order of start, then kind; offsets count characters."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(kind, *m.span(), m[0]) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    taken = Spans(len(text))
    for _, start, end, _ in found:
        taken.add(start, end)
    for match in CONTEXT.finditer(text):
        start, end = match.span(1)
        if taken.free(start, end) and guess_cost(match[1], ranks) >= least_cost:
            found.append(("credential", start, end, match[1]))
    found.sort(key=lambda secret: (secret[1], KINDS.index(secret[0])))
    return [{"kind": kind, "start": start, "end": end, "guesses_log10": guess_cost(value, ranks)} for kind, start, end, value in found]


def find_secrets(docs: DataFrame, words_path: str, least_cost: float = 10.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, secrets) of every document; ``secrets`` holds kind, start, end and the guesses as a power of ten.

    Kinds are ``assign`` (a credential name, = or : and a value of 12 or more
    characters), ``access`` (an access key id), ``hex`` (16 or more lower-case
    hexadecimal digits) and ``credential`` (any other value in a credential
    context that takes 10 ** ``least_cost`` guesses).  Null and empty texts
    have no secrets; repeated rows give repeated result rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses_log10", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = word_ranks(words_path)
        for batch in batches:
            maybe = pc.match_substring_regex(batch["text"], CONTEXT_ANYWHERE)
            for pattern in (ACCESS, HEX):
                maybe = pc.or_(maybe, pc.match_substring_regex(batch["text"], pattern.pattern))
            secrets = [secret_spans(text.as_py(), ranks, least_cost) if likely else [] for text, likely in zip(batch["text"], maybe.to_pylist(), strict=True)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(secrets, kind)})

    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text).mapInArrow(scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long,guesses_log10:double>>")


def joined_spans(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
