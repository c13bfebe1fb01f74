"""JSON envelopes: messages whose top-level `payload` field holds one record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefixes (with and without a schema) and the suffix that producers wrap around each forwarded line.
_ENVELOPE_PREFIXES = (
    '{"schema":{"type":"string","optional":false},"payload":"',
    '{"payload":"',
)
_ENVELOPE_SUFFIX = '"}'

# Matches text whose string literals are all double-quoted, with no unescaped control characters or invalid escapes.
_STRICT_JSON_STRINGS_PATTERN = (
    r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrtu])*+")*+\z"""
)
# Captures the text before the next number outside a string literal (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)"""


def wrap_payload(payload: Column) -> Column:
    """Wrap a string payload in a JSON envelope."""
    return F.to_json(F.struct(payload.alias("payload")))


def extract_payload_fast(value: Column) -> Column:
    """Extract the payload of a standard-format envelope with no escape sequences. Return null for other messages.

    Nearly all messages use this format, and taking a substring is several times cheaper than parsing the JSON.
    """
    prefix_length = F.coalesce(
        *(
            F.when(value.startswith(prefix), len(prefix))
            for prefix in _ENVELOPE_PREFIXES
        )
    )
    payload_length = F.octet_length(value) - prefix_length - len(_ENVELOPE_SUFFIX)
    payload = F.substring(value.cast("binary"), prefix_length + 1, payload_length).cast(
        "string"
    )
    return F.when(
        value.endswith(_ENVELOPE_SUFFIX) & payload.rlike(r'\A[^"\\\x00-\x1f]++\z'),
        payload,
    )


def is_json_object(value: Column) -> Column:
    """Return whether `value` is a single well-formed JSON object. The result is never null.

    Spark's parser alone is too lenient: it accepts single quotes and unescaped control characters, and ignores content
    after the first value. String literals are therefore validated separately. To detect trailing content, the text is
    parsed as the first element of a two-element array whose second element, a checksum the input cannot spoof, must be
    read back intact.
    """
    checksum = F.xxhash64(value).cast("string")
    parsed_checksum = F.get_json_object(
        F.concat(F.lit("["), value, F.lit(","), checksum, F.lit("]")), "$[1]"
    )
    return F.coalesce(
        value.rlike(r"\A\s*\{")
        & value.rlike(_STRICT_JSON_STRINGS_PATTERN)
        & (parsed_checksum == checksum),
        F.lit(False),
    )


def parse_payload(value: Column) -> Column:
    """Extract the payload of a well-formed JSON object. Non-string payloads are returned as JSON text.

    Spark's parser would round numbers to doubles. To preserve them exactly, they are quoted as strings before parsing
    and delimited by hash-based sentinels that the input cannot spoof.
    """
    sentinel = F.concat(F.lit("<"), F.xxhash64(value).cast("string"), F.lit(">"))
    prefix = F.concat(F.lit('"'), sentinel)
    suffix = F.concat(sentinel, F.lit('"'))
    quoted_json = F.regexp_replace(
        value,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix),
    )
    return F.replace(
        F.replace(
            F.replace(F.get_json_object(quoted_json, "$.payload"), prefix), suffix
        ),
        sentinel,
    )
