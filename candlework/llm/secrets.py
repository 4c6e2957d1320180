"""Find and redact credentials in text: known patterns, and strings near sensitive words that their surroundings do not explain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import ahocorasick
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind, pattern, the group whose length counts, and its least length
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "novel")

#: Words that announce a credential: a long string that starts at most REACH characters after them.
SENSITIVE = re.compile(
    r"(?:credential|bearer|authorization|auth|private|signature|passphrase|password|passwd|secret|token|access|login|pwd|key)s?(?=[^A-Za-z0-9])",
    re.IGNORECASE | re.ASCII,
)
SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
REACH = 40
#: What may stand between the lines or parts of one credential.
BREAK = re.compile(rf"[^A-Za-z0-9]{{0,{REACH}}}")
#: The lines of a private key, after its headers. The last may be short if the end of the block follows.
KEY_BLOCK = re.compile(
    r"""-----BEGIN\ [A-Z0-9 ]{0,40}PRIVATE\ KEY[A-Z ]{0,10}-----
    (?:(?:\\[nrt]|[\s"'>|,;])++[A-Za-z-]++:[^\n\\]*+)*+
    (?:\\[nrt]|[\s"'>|,;])*+
    (?P<lines>[A-Za-z0-9+/=]{20,}+(?:(?:\\[nrt]|[\s"'>|,;])++(?:[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?=(?:\\[nrt]|[\s"'>|,;])*+-----END)))*+)""",
    re.VERBOSE,
)

#: Identifiers that are common in source code and configuration: text that compresses against them is no secret.
IDENTIFIERS = (
    "access_token_expires_in", "authorization_endpoint", "aws_access_key_id", "aws_secret_access_key",
    "certificate_authority_data", "client_credentials", "connection_string", "content_security_policy",
    "credentials_provider", "environment_variables", "getAuthenticationManager", "is_authenticated",
    "key_management_service", "login_required", "private_key_file", "public_key_fingerprint",
    "refresh_token_expires_in", "service_account_name", "signature_algorithm", "user_authentication_backend",
)
#: Characters of text on each side of a candidate that serve as its dictionary.
SURROUNDINGS = 1000
#: Compressed bytes per character above which a candidate is random; English text needs about 0.5, base64 keys 0.75.
NOVELTY = 0.65

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every known pattern, leftmost and without overlaps within a kind."""
    found = []
    folded = text.lower()
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(w in folded for w in ASSIGN_WORDS):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def _value(secret: str) -> str:
    """The secret without a name before or a filling after it, as in `id=...` and `...==`."""
    return max(secret.split("="), key=len)


def marginal_bytes(text: str, start: int, end: int, identifiers: bytes) -> int:
    """Bytes that text[start:end] adds to what is already known: the identifiers and the text around it, without copies."""
    value = _value(text[start:end])
    reach, blank = SURROUNDINGS + len(value), "\n" * len(value)  # a copy at the edge counts as a whole
    before = text[max(0, start - reach) : start].replace(value, blank)[-SURROUNDINGS:]
    around = before + "\n" + text[end : end + reach].replace(value, blank)[:SURROUNDINGS]
    known = zstandard.ZstdCompressionDict(identifiers + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False)
    return len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))


def novel_spans(text: str, taken: Sequence[tuple[int, int]], identifiers: bytes) -> list[tuple[int, str, int]]:
    """Private keys, strings soon after a sensitive word that hold letters and digits and do not compress, and all copies."""
    found = [(m.start("lines"), "novel", m.end("lines")) for m in KEY_BLOCK.finditer(text)]
    covered = bytearray(len(text))  # 1 where a secret is known

    def cover(spans: Iterable[tuple[int, int]]) -> None:
        for a, b in spans:
            covered[a:b] = b"\1" * (b - a)

    cover([*taken, *((a, b) for a, _, b in found)])
    seen, last = set(), 0
    for word in SENSITIVE.finditer(text):
        at, limit = max(word.end(), last), word.end() + REACH
        while m := CANDIDATE.search(text, at, limit + SHORTEST):
            start = m.start()
            at = end = CANDIDATE.match(text, start).end()
            if start in seen:
                continue
            seen.add(start)
            if covered.find(1, start, end) >= 0 or not (re.search(r"\d", text[start:end]) and re.search(r"[A-Za-z]", text[start:end])):
                continue
            if marginal_bytes(text, start, end, identifiers) >= NOVELTY * (end - start):
                found.append((start, "novel", end))
                last, limit = end, max(limit, BREAK.match(text, end).end())
    cover((a, b) for a, _, b in found)
    return found + [(a, "novel", b) for a, b in _copies(text, {_value(text[a:b]) for a, _, b in found}) if covered.find(1, a, b) < 0]


def _copies(text: str, values: set[str]) -> list[tuple[int, int]]:
    """Where the values stand in the text, each from left to right without overlaps, found in one pass for all of them."""
    finder = ahocorasick.Automaton()
    for value in values:
        finder.add_word(value, value)
    if not values:
        return []
    finder.make_automaton()
    found, ends = [], dict.fromkeys(values, 0)
    for last, value in finder.iter(text):
        start = last + 1 - len(value)
        if start >= ends[value]:
            ends[value] = last + 1
            found.append((start, last + 1))
    return found


def all_spans(text: str, identifiers: bytes) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets of a text, by start and then kind."""
    spans = pattern_spans(text)
    spans += novel_spans(text, [(a, b) for a, _, b in spans], identifiers)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _known(identifiers: Sequence[str]) -> bytes:
    return ("\n".join(identifiers) + "\n").encode()


def secret_spans(text: Column, identifiers: Sequence[str] = IDENTIFIERS) -> Column:
    """Secrets in a text column as an array of (kind, start, end), in code points, end exclusive, by start and then kind.

    Null and empty texts give an empty array. Overlapping finds of different kinds are all listed.
    """
    known = _known(identifiers)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in all_spans(t.as_py() or "", known)] for t in texts], _SPAN_TYPE)

    return F.arrow_udf(scan, SPANS)(text)


def redact(docs: DataFrame, column: str = "text", mark: str = "[SECRET]", identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark. Null texts stay null."""
    known = _known(identifiers)

    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            t, kept, at = value.as_py(), [], 0
            for start, _, end in all_spans(t or "", known):
                if start >= at:
                    kept += [t[at:start], mark]
                at = max(at, end)
            out.append("".join([*kept, t[at:]]) if kept else t)
        return pa.array(out, pa.string())

    return docs.withColumn(column, F.arrow_udf(clean, "string")(column))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known kind, a digest of those spans, and all spans as text."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "novel")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), count("novel"))
