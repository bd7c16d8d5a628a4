"""Synthetic labelled sentences for training the PII model when no labelled data is available.

In a format template, `#` is a digit, `%` a hex digit, `~` a lowercase letter, `^` an uppercase
letter and `*` any alphanumeric character. A trailing `!` is a Luhn check digit.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrays import let
from orderstar.llm.pii_candidates import passes_luhn

# Positive examples: pairs of PII formats and their cue prefixes. Each list is "|"-delimited.
PII_TEMPLATES = (
    (
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~~.org|~~~~## at ~~~~~ dot net|~~~~ @ ~~~~.com",
        "email: |write to |contact me: |my e-mail is ",
    ),
    (
        "(###) ###-####|###-###-####|###.###.####|0## #### ####|0#### ######|##########",
        "phone: |call me on |tel. |mobile number |fax ",
    ),
    (
        "4##############!|5##############!|37############!|4###.####.####.###!|5### #### #### ###!",
        "card number |paid by Visa |credit card: |account ",
    ),
    (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%|2a0%:%%%%::%%%%:%%|%%:%%:%%:%%:%%:%%",
        "client |IP address |device MAC |ipv6 = ",
    ),
    (
        "###-##-####|### ## ####|#########|^########|^^#######",
        "SSN: |social security number |passport no. |tax id ",
    ),
    (
        "DE## #### #### #### #### ##|GB##^^^^##############|FR## #### #### #### #### #### ###",
        "IBAN |transfer to |bank account: ",
    ),
    (
        "%" * 40
        + "|"
        + "%" * 32
        + "|~~_~~~~_"
        + "*" * 24
        + "|~~~_"
        + "*" * 36
        + "|"
        + "^#^^" * 5,
        'token = "|API_KEY=|password: |Authorization: Bearer |SECRET = "|the access key is ',
    ),
    ("19##-0#-1#|1#/0#/19##|#.#.19##", "born on |date of birth: |DOB "),
)
# Hard negatives: pairs of formats that only resemble PII and their cue prefixes.
NON_PII_TEMPLATES = (
    (
        "#########|##########|############|########",
        "order |invoice no. |ticket #|total: ",
    ),
    (
        "################|978##########|##############",
        "ISBN |serial number |order id = ",
    ),
    (
        "###############|################|####-####-####-####",
        "serial |invoice |ticket ",
    ),
    (
        "### ### ###|##.###.###|###.###.###|####.#####|####-####",
        "total |population |version ",
    ),
    ("^^######|^#######|^^##^^^^####^^^^", "SKU |part |model: |serial "),
    ("##:##:##|#:##:##|##:##:##:###", "time |at |elapsed: "),
    (
        f"{'%' * 40}|{'%' * 32}|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|~~~~~~-~~~~~~~~-20##-~~~~",
        'commit |sha = "|checksum: |see /files/|build ',
    ),
    ("20##-0#-1#|1#/0#/20##|#.#.20##", "dated |published |updated: "),
    ("~~~~~~ at ~~~~~~.com|~~~~ at ~~~~.org", "it is |more is |now "),
)
# Neutral context shared by both classes, and unit suffixes used only for negative examples.
NEUTRAL_PREFIXES = "|and the |it was |see |of |here: |(|that is all. "
NEUTRAL_SUFFIXES = '|.| and so on|, then| is the one|"|)|!'
UNIT_SUFFIXES = " bytes| items| USD| views"

_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Generate `num_rows` deterministic rows of `text` and its PII `spans` (`start`, `end`).

    As in real text, negatives appear in neutral context far more often than PII does. The model
    therefore classifies a format shared by both classes as PII only when it follows a cue.
    """

    def hash_to_index(salt: str, size: Column | int, *extra_cols: Column) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt), *extra_cols), size).cast("int")

    def choose(salt: str, choices: Column | str) -> Column:
        options = F.split(F.lit(choices), r"\|")
        return F.get(options, hash_to_index(salt, F.size(options)))

    def sample_template_field(field_idx: int) -> Column:
        pii_choices, non_pii_choices = (
            F.get(
                F.lit([template[field_idx] for template in templates]),
                hash_to_index("family", len(templates)),
            )
            for templates in (PII_TEMPLATES, NON_PII_TEMPLATES)
        )
        return choose(
            f"part {field_idx}", F.when(is_pii, pii_choices).otherwise(non_pii_choices)
        )

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        replacements = (
            F.when(
                symbol == key,
                F.lit(chars).substr(
                    hash_to_index("fill", len(chars), index) + 1, F.lit(1)
                ),
            )
            for key, chars in _ALPHABETS.items()
        )
        return F.coalesce(*replacements, symbol)

    is_pii = F.col("id") % 2 == 0
    is_neutral = hash_to_index("neutral", 10) < F.when(is_pii, 3).otherwise(7)
    has_unit = ~is_pii & (hash_to_index("unit", 10) == 0)
    filled = F.array_join(
        F.transform(F.split(sample_template_field(0), ""), fill_placeholder), ""
    )
    parts = spark.range(num_rows, numPartitions=1).select(
        is_pii.alias("is_private"),
        F.when(is_neutral, choose("lead", NEUTRAL_PREFIXES))
        .otherwise(sample_template_field(1))
        .alias("lead"),
        let(filled, _fill_check_digit).alias("value"),
        choose(
            "tail", F.when(has_unit, UNIT_SUFFIXES).otherwise(NEUTRAL_SUFFIXES)
        ).alias("tail"),
    )
    start = F.length("lead")
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    spans = F.array_repeat(span, F.col("is_private").cast("int"))
    return parts.select(
        F.concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )


def _fill_check_digit(value: Column) -> Column:
    candidates = F.transform(
        F.lit(list(string.digits)), lambda d: F.replace(value, F.lit("!"), d)
    )
    valid = F.filter(
        candidates, lambda card: passes_luhn(F.regexp_replace(card, "[^0-9]", ""))
    )
    return F.when(value.endswith("!"), valid[0]).otherwise(value)
