"""Synthetic training data for teams without labelled examples: fake PII and hard negatives that resemble it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.tables import literal_table

# Each wildcard in a format string is replaced with a random choice from its values.
_WILDCARDS = {
    "#": list("0123456789"),
    "?": list("abcdefghijklmnopqrstuvwxyz"),
    "!": list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "^": list("0123456789abcdef"),
    "&": list("0123456789ABCDEF"),
    "*": list("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    "~": [str(octet) for octet in range(256)],
}

_NEUTRAL_PREFIXES = ["", "and then ", "she wrote ", "it was ", "as we said, "]
_CARD_FORMATS = ["#" * 16, "#### #### #### ####", "####-####-####-####"]
_PHONE_FORMATS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
    "0### #######",
]
_NUMBER_PREFIXES = [
    "order ",
    "Invoice no. ",
    "tracking number: ",
    "serial ",
    "part ",
    "item ",
    "Ref: ",
]

# Each entry is (PII kind, value formats, prefixes). The kind is None for negative examples.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ["????.##@?????.com", "?????[at]????[dot]org", "???? (at) ?????.net"],
        [*_NEUTRAL_PREFIXES, "mail ", "Contact: "],
    ),
    (
        "ip",
        ["~.~.~.~", "2^^^:^^^:^^^^:^^:^^^^:^^^^:^^^:^^^^", "2^^^:^^^::^^^:^^^^"],
        [*_NEUTRAL_PREFIXES, "host ", "IP: "],
    ),
    ("card", _CARD_FORMATS, [*_NEUTRAL_PREFIXES, "card ", "Visa: ", "paid with "]),
    ("card", ["3### ###### #####", "3" + "#" * 14], ["card ", "Amex: ", "paid with "]),
    (
        "phone",
        [*_PHONE_FORMATS, "+1 (###) ###-####", "+## ## #### ####"],
        [*_NEUTRAL_PREFIXES, "call ", "Tel: ", "mobile "],
    ),
    ("ssn", ["###-##-####"], [*_NEUTRAL_PREFIXES, "SSN: ", "social security number "]),
    (
        "iban",
        ["DE## #### #### #### #### ##", "GB##!!!!" + "#" * 14, "FR" + "#" * 25],
        [*_NEUTRAL_PREFIXES, "IBAN: ", "account "],
    ),
    (
        "secret",
        ["^" * 32, "^" * 40, "&" * 40, "??_#" + "*" * 32],
        ['token = "', "API_KEY=", "password: ", "Bearer "],
    ),
    (
        None,
        [*_CARD_FORMATS, *_PHONE_FORMATS[1:], "###-##-####", "!!" + "#" * 14, "#" * 22],
        _NUMBER_PREFIXES,
    ),
    (
        None,
        [
            "20##-0#-1#",
            "0#/1#/20##",
            "0#.0#.19##",
            "19##-20##",
            "1#:3#:4#",
            "20##-0#-2# 1#",
        ],
        [*_NEUTRAL_PREFIXES, "call on "],
    ),
    (
        None,
        [
            "#####",
            "########",
            "1" + "#" * 9,
            "1" + "#" * 12,
            "# ### ###",
            "## ## ## ## ##",
        ],
        [*_NEUTRAL_PREFIXES, "total: "],
    ),
    (
        None,
        ["0### ###", "0# ###", "0## ##", "0#-##", "0#/##", "0#.## ##"],
        [*_NEUTRAL_PREFIXES, "room "],
    ),
    (
        None,
        ["#." + "#" * 16, "0.######", "978-#-###-#####-#", "#" * 30, "1" + "0" * 15],
        [*_NEUTRAL_PREFIXES, "x = "],
    ),
    (
        None,
        ["#.#.3###.##", "1#.#.1####.###"],
        [*_NEUTRAL_PREFIXES, "version ", "build "],
    ),
    (
        None,
        ["^" * 32, "^" * 40, "&" * 40, "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^"],
        [*_NEUTRAL_PREFIXES, "commit ", "checksum: "],
    ),
    (
        None,
        ["????-???-??????-20##-?????", "???_?????_????????_v#"],
        [*_NEUTRAL_PREFIXES, "name = ", "example.org/"],
    ),
)

_SUFFIXES = ["", ".", ", and so on.", " was given.", '" too', "!", "\n"]


def generate_synthetic_examples(spark: SparkSession, n_variants: int = 30) -> DataFrame:
    """Generate ``n_variants`` random sentences per format and prefix, as ``text`` with ground-truth ``spans``."""
    rows = [
        (kind, fmt, prefix)
        for kind, formats, prefixes in _EXAMPLE_TEMPLATES
        for fmt in formats
        for prefix in prefixes
    ]
    templates = literal_table(spark, rows, "kind string, shape string, opening string")
    templates = templates.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(n_variants)))
    )
    wildcard_map = F.create_map(
        *(F.lit(item) for entry in _WILDCARDS.items() for item in entry)
    )

    def choose_by_hash(options: Column, salt: Column) -> Column:
        return F.get(
            options,
            F.pmod(F.hash("shape", "opening", "variant", salt), F.size(options)),
        )

    chars = F.regexp_extract_all("shape", F.lit("."), 0)
    value = F.array_join(
        F.transform(
            chars,
            lambda char, i: F.coalesce(choose_by_hash(wildcard_map[char], i), char),
        ),
        "",
    )
    examples = templates.withColumns(
        {"value": value, "ending": choose_by_hash(F.lit(_SUFFIXES), F.lit(-1))}
    )
    spans = "array(struct(kind, length(opening) AS start, length(opening) + length(value) AS end))"
    return examples.selectExpr(
        "concat(opening, value, ending) AS text",
        f"nvl2(kind, {spans}, array()) AS spans",
    )
