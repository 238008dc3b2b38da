"""Personal data replaced by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, card numbers, IP addresses and names after a
title or with a listed given name are replaced.  A surrogate depends only on the secret key and the value, so one
person keeps one surrogate in all documents, and every part of the format stays:
separators, letter case, script, country code, the validity of a card number's
check digit, the gender of listed given names.  All values of one format form a
single cycle in an order keyed by HMAC, and each is replaced by the next: no two
get the same surrogate, and none gets itself.  All distinct values of the corpus
are nevertheless checked against each other before any text is rewritten, and
drawn anew under another tweak if two ever met.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.lookup import Spans
from carteira.sources.tables import ensure_checkpoint_dir

#: Given names by script and gender; a name's surrogate comes from the same row.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "David", "Peter", "Thomas", "Daniel", "Lukas", "Felix", "Pierre", "Louis", "Carlos", "Miguel", "Pablo", "José", "João", "Paul", "Martin"),
    ("Mary", "Linda", "Susan", "Emma", "Olivia", "Laura", "Julia", "Hannah", "Greta", "Ingrid", "Claire", "Camille", "Carmen", "Lucia", "Elena", "Maria", "Anna", "Sofia", "Ana"),
    ("Иван", "Пётр", "Алексей", "Дмитрий", "Сергей", "Николай"),
    ("Анна", "Мария", "Ольга", "Елена", "Ирина", "Татьяна"),
)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýœß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŒ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
LETTER = {letter: (alphabet, number) for alphabet in ALPHABETS for number, letter in enumerate(alphabet)}
NAME_ROW = {name: row for row in GIVEN_NAMES for name in row}
GIVEN = "|".join(NAME_ROW)
#: Country codes: one digit, two digits, or else three.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})|")

NAME = r"[^\W\d_][\w'’-]+"
WORD = re.compile(NAME)
PATTERNS = {
    "email": re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    "card": re.compile(r"(?<![\w.+])\d(?:[ -]?\d){12,18}(?![\w])"),
    "phone": re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}|\(\d{2,4}\) ?\d{3,5}[ .-]\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w])"),
    "name": re.compile(rf"(?<=\bMr |\bMs |\bDr )(?=[^\W\d_a-z]){NAME}(?: (?=[^\W\d_a-z]){NAME})?|(?:(?<=\bMr\. )|(?<=\bMs\. )|(?<=\bDr\. )|(?<=\bMrs )|(?<=\bMrs\. )|(?<=\bMme )|(?<=\bHerr )|(?<=\bFrau )|(?<=\bSeñor )|(?<=\bSeñora ))(?=[^\W\d_a-z]){NAME}(?: (?=[^\W\d_a-z]){NAME})?|\b(?:{GIVEN})\b(?: (?=[^\W\d_a-z]){NAME})?"),
}
#: Texts without any of these hold no personal data; for a quick search of whole columns.
ANYWHERE = rf"@|\d[ .()-]{{0,2}}\d{{2}}|\d\.\d+\.\d|Mr|Ms|Dr|Mme|Herr|Frau|Señor|{GIVEN}"


#: Keys to try before two values that always meet count as an error.
TWEAKS = 8


def draw(key: bytes, *context: object) -> int:
    return int.from_bytes(hmac.new(key, repr(context).encode(), hashlib.sha256).digest(), "big")


def letters_like(letter: str) -> tuple[str, int]:
    """The alphabet of a letter or digit and its place there; of unlisted scripts, the letters of like case around it."""
    if letter in LETTER:
        return LETTER[letter]
    start = ord(letter) & ~127
    near = "".join(other for other in map(chr, range(start, start + 128)) if other.isalpha() and other not in LETTER and (other.isupper(), other.islower()) == (letter.isupper(), letter.islower()))
    return near, near.index(letter)


def permute(symbols: list[int], sizes: list[int], key: bytes, back: bool = False) -> list[int]:
    """A keyed permutation of all symbol lists with these alphabet sizes, or its inverse (a Feistel network over even and odd places)."""
    symbols = list(symbols)
    for turn in reversed(range(8)) if back else range(8):
        other = tuple(symbols[1 - turn % 2 :: 2])
        stream = draw(key, turn, tuple(sizes), other)
        for at in range(turn % 2, len(symbols), 2):
            stream, shift = divmod(stream, sizes[at])
            symbols[at] = (symbols[at] + (-shift if back else shift)) % sizes[at]
            if stream < 1 << 32:
                stream = draw(key, turn, at, other)
    return symbols


def following(symbols: list[int], sizes: list[int], key: bytes) -> list[int]:
    """The next symbol list in a keyed order of all of them, in which the first follows the last."""
    places = permute(symbols, sizes, key)
    for at, size in enumerate(sizes):
        places[at] = (places[at] + 1) % size
        if places[at]:
            break
    return permute(places, sizes, key, back=True)


def same_shape(text: str, key: bytes) -> str:
    """Every letter and digit replaced within its own alphabet; all else stays."""
    places = [at for at, letter in enumerate(text) if letter in LETTER or letter.isalpha()]
    letters = list(text)
    known = [letters_like(text[at]) for at in places]
    for at, (alphabet, _), number in zip(places, known, following([number for _, number in known], [len(alphabet) for alphabet, _ in known], key), strict=True):
        letters[at] = alphabet[number]
    return "".join(letters)


def walk_to(value: str, step: Callable[[str], str], valid: Callable[[str], bool]) -> str:
    """Repeat a permutation until it lands among the valid values; this permutes the valid values themselves."""
    value = step(value)
    while not valid(value):
        value = step(value)
    return value


def name_surrogate(name: str, key: bytes) -> str:
    """Listed given names change places within their row; other names get other letters."""
    row = NAME_ROW.get(name)
    if row:
        return sorted(row, key=lambda other: draw(key, other))[(sorted(row, key=lambda other: draw(key, other)).index(name) + 1) % len(row)]
    return walk_to(name, lambda text: same_shape(text, key), lambda text: text not in NAME_ROW)


def check_digit(digits: str) -> int:
    """The Luhn digit that makes ``digits`` a valid card number."""
    doubled = (int(digit) * (2 - at % 2) for at, digit in enumerate(reversed(digits)))
    return -sum(value - 9 * (value > 9) for value in doubled) % 10


def card_surrogate(card: str, key: bytes) -> str:
    """The first digit, which names the card's network, stays."""
    digits = re.sub(r"\D", "", card)
    body = digits[0] + same_shape(digits[1:-1], key)
    new = iter(body + str((check_digit(body) + int(digits[-1]) - check_digit(digits[:-1])) % 10))
    return "".join(next(new) if letter.isdigit() else letter for letter in card)


def ip_kind(address: str) -> str:
    return next((start for start in ("10.", "127.", "192.168.") if address.startswith(start)), "")


def ip_surrogate(address: str, key: bytes) -> str:
    return walk_to(address, lambda text: ".".join(map(str, following(list(map(int, text.split("."))), [256] * 4, key))), lambda text: ip_kind(text) == ip_kind(address))


def email_surrogate(email: str, key: bytes) -> str:
    """Another mailbox in a reserved domain that encodes the old one's host."""
    mailbox, _, host = email.lower().rpartition("@")
    labels = host.split(".")
    return f"{same_shape(mailbox, key)}@{same_shape('.'.join(labels[:-1]), key)}.{labels[-1]}.example"


def phone_surrogate(phone: str, key: bytes) -> str:
    """The country code stays."""
    code = COUNTRY.match(phone)[0]
    return code + same_shape(phone[len(code) :], key)


SURROGATES = {"email": email_surrogate, "ip": ip_surrogate, "card": card_surrogate, "phone": phone_surrogate, "name": lambda name, key: " ".join(name_surrogate(part, key) for part in name.split(" "))}


@lru_cache(100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    return SURROGATES[kind](value, hmac.new(key, kind.encode(), hashlib.sha256).digest())


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in order; of overlapping finds the first kind listed stays."""
    found: list[tuple[int, int, str]] = []
    taken = Spans(len(text))

    def add(start: int, end: int, kind: str) -> None:
        if taken.free(start, end):
            taken.add(start, end)
            found.append((start, end, kind))

    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            add(*match.span(), kind)
    families = {text[start:end].split(" ")[-1] for start, end, kind in found if kind == "name"}
    if families:
        for match in WORD.finditer(text):
            if match[0] in families:
                add(*match.span(), "name")
    return sorted(found)


def canonical(kind: str, value: str) -> str:
    """The form in which two mentions of one entity are equal."""
    if kind == "ip":
        return ".".join(str(int(part)) for part in value.split("."))
    return value.lower() if kind == "email" else value


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def entity_values(docs: DataFrame, key: bytes) -> DataFrame:
    """Distinct (kind, value, surrogate) over all documents, values as digests."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.filter(batch["text"], pc.match_substring_regex(batch["text"], ANYWHERE)).to_pylist()
            values = sorted({(kind, canonical(kind, text[start:end])) for text in texts for start, end, kind in entities(text)})
            if values:
                rows = [(kind, hashlib.sha256(value.encode()).digest()[:16], surrogate(kind, value, key)) for kind, value in values]
                yield pa.record_batch(list(map(pa.array, zip(*rows, strict=True))), names=["kind", "value", "surrogate"])

    return texts_of(docs).select("text").mapInArrow(scan, "kind string, value binary, surrogate string").distinct()


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, entities) of every document, its personal data replaced.

    ``entities`` lists kind, start and end in the new text.  A null text gives
    an empty one; texts without personal data come back unchanged; repeated rows
    give repeated result rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    for tweak in range(1, TWEAKS + 1):
        if entity_values(docs, key).groupBy("kind", "surrogate").count().where("count > 1").isEmpty():
            break
        key = hmac.new(key, str(tweak).encode(), hashlib.sha256).digest()
    else:
        raise ValueError(f"two values share a surrogate under each of {TWEAKS} keys")
    kind_list = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rewrite(text: str) -> tuple[str, list[dict]]:
        parts, spans, at, length = [], [], 0, 0
        for start, end, kind in entities(text):
            new = surrogate(kind, canonical(kind, text[start:end]), key)
            parts += text[at:start], new
            length += start - at
            spans.append({"kind": kind, "start": length, "end": length + len(new)})
            length, at = length + len(new), end
        return "".join([*parts, text[at:]]), spans

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maybe = pc.match_substring_regex(batch["text"], ANYWHERE).to_pylist()
            rows = [rewrite(text) if likely else (text, []) for text, likely in zip(batch["text"].to_pylist(), maybe, strict=True)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array([text for text, _ in rows], pa.string()), "entities": pa.array([spans for _, spans in rows], kind_list)})

    return texts_of(docs).mapInArrow(scan, "doc_id long, text string, entities array<struct<kind:string,start:long,end:long>>")
