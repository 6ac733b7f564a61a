"""Synthetic annotated sentences for training the PII span model without labelled data.

Each sentence contains one random value, either PII or a hard negative that resembles it. In half
of the sentences, a cue word precedes the value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.functions.sql import text, string_array_sql
from furrow.llm.pii_candidates import luhn_remainder_sql
from furrow.llm.span_sql import let

# Cue words and value templates for each PII kind, with hard negatives under None. Placeholders:
# "#" any digit, "^" a digit from 2 to 9, "*" a hex digit, "~" a letter, "!" the Luhn check digit.
TEMPLATES = {
    "email": (
        ["mail", "write to", "contact:"],
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~~.~~~##(at)~~~~~~.org",
            "~~~~~ at ~~~~ dot co dot uk",
        ]
        + ["~~~~~~ @ ~~~~#.~~~~~~~.com", "~~~@~~~~[.]net"],
    ),
    "ip": (
        ["IP", "host", "login from"],
        [
            "1##[.]^#[.]#[.]1##",
            "^#.1##.^#[.]#",
            "2001:***:****:*:****:**:***:****",
            "fe80::***:**",
        ],
    ),
    "card": (
        ["card", "Visa:", "paid with"],
        [
            "4##############!",
            "5### #### #### ###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ],
    ),
    "phone": (
        ["call", "Tel.", "phone:", "mobile", "fax"],
        [
            "(^##) ^##-####",
            "^##-^##-####",
            "^##.^##.####",
            "+1 (###) ^##-####",
            "1-8##-^##-####",
        ]
        + ["0^## ^######", "0^ ## ## ## ##", "0^# #### ####", "00^# ^## ######"],
    ),
    None: (
        [
            "order",
            "invoice",
            "ISBN",
            "serial",
            "total",
            "version",
            "date",
            "ref:",
            "ticket",
        ],
        [
            "20##-0^-1#",
            "1#.0^.20##",
            "20##-0^-2# 1#",
            "19##-20##",
            "^# ^# ^# ^# ^#",
            "^#",
            "^###",
        ]
        + [
            "^# ### ### ###",
            "$^## ### ####",
            "~~-^##-^##-####",
            "^##-^##-####-##",
            "0.#########",
        ]
        + ["978-#-###-#####-#", "^#########", "^###############", "19## 19## 20## 20##"]
        + ["1#:0#:0#", "^#:^#:^#:^#", "^ dot ^", "^#####"],
    ),
}

_SUFFIXES = [".", ", ~~~", " ~~ ~~~~", "", ")", " 0^/^#"]


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 4000) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``, each with a kind, start and end."""
    template_structs = ", ".join(
        f"named_struct('kind', string({text(kind) if kind else 'NULL'}),"
        f" 'cues', {string_array_sql(cues)}, 'template', {text(template)})"
        for kind, (cues, templates) in TEMPLATES.items()
        for template in templates
    )
    remainder = luhn_remainder_sql(
        "regexp_replace(replace(draft, '!', '0'), '[^0-9]', '')"
    )
    value = f"IF(draft LIKE '%!', replace(draft, '!', string((10 - {remainder}) % 10)), draft)"
    cue = f"IF(pmod(xxhash64(id, 'has cue'), 2) = 0, {_random_choice_sql('form.cues', 1)} || ' ', '')"
    span = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || value))"
    return (
        spark.range(n_rows)
        .withColumn("form", expr(_random_choice_sql(f"array({template_structs})", 0)))
        .selectExpr(
            "form.kind",
            f"{_fill_template_sql(text('~~~~ ~~ ~~~~~ '))} || {cue} AS lead",
            f"{let('draft', _fill_template_sql('form.template'), value)} AS value",
            f"{_fill_template_sql(_random_choice_sql(string_array_sql(_SUFFIXES), 2))} AS ending",
        )
        .selectExpr(
            "lead || value || ending AS text",
            f"IF(kind IS NULL, array(), array({span})) AS spans",
        )
    )


def _random_choice_sql(options: str, salt: int) -> str:
    return f"{options}[int(pmod(xxhash64(id, 'choice', {salt}), size({options})))]"


def _fill_template_sql(template: str) -> str:
    charset = """CASE mark WHEN '#' THEN '0123456789' WHEN '^' THEN '23456789'
        WHEN '*' THEN '0123456789abcdef' WHEN '~' THEN 'abcdefghijklmnopqrstuvwxyz' ELSE mark END"""
    random_char = let(
        "set",
        charset,
        "substr(set, int(pmod(xxhash64(id, i, set), length(set))) + 1, 1)",
    )
    chars = f"split({template}, '')"
    return f"array_join(transform({chars}, (mark, i) -> IF(mark = '', '', {random_char})), '')"
