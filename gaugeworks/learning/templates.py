"""Mine templates from unparsed lines as drafts for new line classes.

Timestamps, numbers and quoted names are always masked as fields. Other fields are inferred: a word
is a field if several distinct words occur in its *slot*. A slot is the line's case-insensitive tag
together with the preceding and following words. Finally, repeated word sequences are collapsed
into one block, so lines that differ only in their number of repeats share a template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    udf,
    when,
)

from gaugeworks.functions.text import lower_case
from gaugeworks.learning.repeats import BLOCK_END, BLOCK_START, fold_repeats
from gaugeworks.operators.conversion import filter_unparsed_lines
from gaugeworks.operators.joins import salted_join
from gaugeworks.session import checkpoint

MIN_FIELD_VARIANTS = 3

_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"

# Maps each field type's template placeholder to the regex it matches.
_FIELD_PATTERNS = {
    "<time>": _TIMESTAMP_PATTERN,
    "<name>": r'"[^"\s]*"',
    "<number>": r"[0-9]+(?:\.[0-9]+)?",
}
_WORD_PLACEHOLDER = "<word>"

# Escapes a literal "<" so that input text can't be mistaken for a placeholder.
_LESS_THAN_PLACEHOLDER = "<lt>"

_SLOT_KEYS = ("tag", "left", "right")


def mine_line_templates(
    converted: DataFrame, min_variants: int = MIN_FIELD_VARIANTS
) -> DataFrame:
    """Return one row per template; every unparsed line belongs to exactly one.

    ``pattern`` is a regular expression, with one capture group per field, that fully matches each
    of the template's lines. It is a draft of the ``head`` and ``block`` of a new line class.
    """
    lines = checkpoint(
        filter_unparsed_lines(converted)
        .groupBy(_mask_known_fields(col("message")).alias("masked"))
        .agg(
            count("*").alias("messages"),
            collect_set("outcome").alias("outcomes"),
            F.min(struct("message_id", "message")).alias("example"),
        )
        .select(
            split("masked", " ").alias("words"), "messages", "outcomes", "example.*"
        )
    )
    template = col("template")
    example = F.min(struct("message_id", "message"))
    outcomes = array_distinct(flatten(collect_set(sort_array("outcomes"))))
    return (
        lines.join(_templates(lines, min_variants), "message_id")
        .groupBy("template")
        .agg(
            _template_to_regex(template).alias("pattern"),
            regexp_count(
                template, lit("|".join([*_FIELD_PATTERNS, _WORD_PLACEHOLDER]))
            ).alias("fields"),
            F.sum("messages").alias("messages"),
            count("*").alias("variants"),
            array_join(sort_array(outcomes), ",").alias("outcomes"),
            example["message_id"].alias("example_message_id"),
            example["message"].alias("example"),
        )
    )


def _mask_known_fields(message: Column) -> Column:
    text = replace(message, lit("<"), lit(_LESS_THAN_PLACEHOLDER))
    for placeholder, pattern in _FIELD_PATTERNS.items():
        text = regexp_replace(text, f"(?U){pattern}", placeholder)
    return regexp_replace(text, r"(?U)\s+", " ")


def _templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Return the ``template`` of each distinct line, keyed by ``message_id``."""
    word_slots = _explode_word_slots(lines)
    variable_slots = (
        word_slots.filter("may_vary")
        .groupBy(*_SLOT_KEYS)
        .agg(count_distinct("word").alias("variants"))
        .filter(col("variants") >= min_variants)
    )
    word = when(col("may_vary") & isnotnull("variants"), _WORD_PLACEHOLDER).otherwise(
        col("word")
    )
    ordered_words = sort_array(collect_list(struct("position", word.alias("word"))))[
        "word"
    ]
    return (
        salted_join(word_slots, variable_slots, _SLOT_KEYS, ["message_id"], "left")
        .groupBy("message_id")
        .agg(array_join(ordered_words, " ").alias("unfolded"))
        .select(
            "message_id", udf(fold_repeats, useArrow=True)("unfolded").alias("template")
        )
    )


def _explode_word_slots(lines: DataFrame) -> DataFrame:
    """Return one row per word with its slot. Tags and timestamps never become inferred fields."""
    words = col("words")
    tag_position = when(get(words, 0) == "", 1).otherwise(0)

    def build_word_slot(word: Column, position: Column) -> Column:
        return struct(
            word.alias("word"),
            position.alias("position"),
            get(words, position - 1).alias("left"),
            get(words, position + 1).alias("right"),
            ((position > tag_position) & (word != "") & ~word.contains("<time>")).alias(
                "may_vary"
            ),
        )

    tagged = lines.withColumn("tag", lower_case(get(words, tag_position)))
    return tagged.select("message_id", "tag", inline(transform(words, build_word_slot)))


def _template_to_regex(template: Column) -> Column:
    pattern = regexp_replace(template, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    groups = {
        token: f"({regex})"
        for token, regex in {**_FIELD_PATTERNS, _WORD_PLACEHOLDER: r"\S+"}.items()
    }
    replacements = {
        " ": r"\s+",
        **groups,
        BLOCK_START: "(?:",
        BLOCK_END: ")+",
        _LESS_THAN_PLACEHOLDER: "<",
    }
    for token, regex in replacements.items():
        pattern = replace(pattern, lit(token), lit(regex))
    return pattern
