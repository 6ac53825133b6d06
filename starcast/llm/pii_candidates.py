"""SQL expressions that extract candidate PII spans and their features from a text.

Generators favour recall, and their spans may overlap. Their patterns use possessive quantifiers and lookbehinds that
anchor to the start of a run, so Java's regex engine matches any input in linear time and without recursion.
"""

from dataclasses import dataclass

from starcast.llm.boosting import N_BINS
from starcast.llm.sql_arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_CHECK_SQL = (
    f"aggregate(transform(regexp_extract_all(reverse(left({_DIGITS_SQL}, 64)), '.', 0), "
    "(digit, i) -> int(digit) * (1 + i % 2)), 0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10 = 0"
)
_VALID_OCTETS_SQL = (
    "forall(regexp_extract_all(value, '[0-9]+', 0), part -> double(part) <= 255)"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a regex.

    ``certain`` is a SQL predicate on the matched ``value``. Matches that satisfy it are accepted regardless of score.
    """

    kind: str
    pattern: str
    certain: str = "false"


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _VALID_OCTETS_SQL
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS_SQL}) BETWEEN 12 AND 19 AND {_LUHN_CHECK_SQL}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS_SQL}) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    CandidateGenerator(
        "phone",
        r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator("phone", r"(?<![0-9])0[0-9]{1,4}+(?:[ ./-][0-9]{2,8}+){1,4}+"),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)

# Every generator requires one of these characters, so most texts are ruled out in a single pass.
_PREFILTER_PATTERN = r"[0-9@:(\[]"

# The shortest possible PII value is an email address such as a@b.c.
_MIN_CANDIDATE_LENGTH = 5
_CONTEXT_CHARACTERS = 32

# Context keywords that suggest the following value is PII, and those that suggest it is not.
_PII_KEYWORDS = (
    "call|phone|tel|mobile|fax|contact|mail|card|visa|mastercard|amex|paid|ip|host|server|client|"
    "ssn|social security|iban|account|token|key|secret|password|bearer"
)
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|part|item|ref|version|release|build|section|commit|sha|checksum|"
    "total|price|population|timestamp"
)

# Integer or boolean SQL expressions over a candidate's ``value`` and the context ``before`` and ``after`` it.
FEATURES = {
    **{
        f"generator_{generator_id}": f"generator = {generator_id}"
        for generator_id in range(len(GENERATORS))
    },
    "length": "length(value)",
    "digits": f"length({_DIGITS_SQL})",
    "small_letters": "regexp_count(value, '[a-z]')",
    "capitals": "regexp_count(value, '[A-Z]')",
    "beyond_hexadecimal": "regexp_count(value, '[G-Zg-z]')",
    "numbers": "regexp_count(value, '[0-9]+')",
    "first_number_length": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_number_length": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "first_character": "ascii(value)",
    "spaces": "regexp_count(value, ' ')",
    "dots": "regexp_count(value, '[.]')",
    "dashes": "regexp_count(value, '-')",
    "colons": "regexp_count(value, ':')",
    "distinct_characters": "size(array_distinct(regexp_extract_all(value, '.', 0)))",
    "passes_luhn": _LUHN_CHECK_SQL,
    "parts_are_bytes": _VALID_OCTETS_SQL,
    "holds_year": "value RLIKE '(?<![0-9])(19|20)[0-9]{2}(?![0-9])'",
    "personal_cue": f"before RLIKE '(?i)(?<![a-z])({_PII_KEYWORDS})(?![a-z])'",
    "harmless_cue": f"before RLIKE '(?i)(?<![a-z])({_NON_PII_KEYWORDS})(?![a-z])'",
    "is_assigned": r"before RLIKE r'[=:] ?[\x22\x27]?\z'",
    "continues_left": r"before RLIKE r'([\w/+-]|\w\.|\) ?|\()\z'",
    "continues_right": r"after RLIKE r'^([\w/@-]|\.\w)'",
}


def candidates_sql(text: str) -> str:
    """Build SQL for an array of candidate spans with ``start``, ``end``, ``kind``, ``certain`` and ``features``.

    Offsets are 0-based code points, end exclusive. The result is null if the text does not match the prefilter.
    """
    match_arrays = ", ".join(
        _generator_matches_sql(text, i, generator)
        for i, generator in enumerate(GENERATORS)
    )
    certain_cases = " ".join(
        f"WHEN {i} THEN {generator.certain}" for i, generator in enumerate(GENERATORS)
    )
    features = ", ".join(
        f"least(int({feature}), {N_BINS - 1})" for feature in FEATURES.values()
    )
    candidate_struct = let(
        "named_struct('start', found.end - length(value), 'end', found.end, 'kind', found.kind, "
        f"'certain', CASE generator {certain_cases} END, 'features', array({features}))",
        **{name: f"found.{name}" for name in ("generator", "value", "before", "after")},
    )
    filtered_matches = f"filter(concat({match_arrays}), found -> length(found.value) >= {_MIN_CANDIDATE_LENGTH})"
    return f"CASE WHEN {text} RLIKE r'{_PREFILTER_PATTERN}' THEN transform({filtered_matches}, found -> {candidate_struct}) END"


def _generator_matches_sql(
    text: str, generator_id: int, generator: CandidateGenerator
) -> str:
    """Build SQL for one generator's matches.

    Spark does not return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """
    match_struct = (
        f"named_struct('generator', {generator_id}, 'kind', '{generator.kind}', 'value', hit, 'end', ends[i], "
        f"'before', right(gaps[i], {_CONTEXT_CHARACTERS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARACTERS}))"
    )
    with_offsets = let(
        f"transform(hits, (hit, i) -> {match_struct})",
        gaps=f"split({text}, r'{generator.pattern}')",
        ends=prefix_scan(
            "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{} + {}"
        ),
    )
    return let(
        f"if(size(hits) = 0, array(), {with_offsets})",
        hits=f"regexp_extract_all({text}, r'{generator.pattern}', 0)",
    )
