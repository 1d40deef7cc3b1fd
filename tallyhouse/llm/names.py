"""Detects person names using context and corpus-wide capitalisation statistics.

Candidates are spans of capitalised words. A word that often appears in lower case in the corpus is
a common word, and is part of a name only after a title or a known given name. A span is a name if
two distinct words remain, or one if the span also has a title, a greeting or a speech verb.
Two-word place and brand names are indistinguishable from person names and are matched as well.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tallyhouse.functions.columns import with_pushdown_barrier
from tallyhouse.llm.entities import CAPITALISED_WORD, END, START
from tallyhouse.operators.skew import fits_broadcast, lookup_join
from tallyhouse.sources.scratch import stage

# Common given names and personal titles, by gender.
GIVEN_NAMES = {
    "female": (
        "Alice Amanda Amy Ana Angela Anna Barbara Camille Carmen Catherine Charlotte Claire "
        "Claudia Dewi Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica "
        "Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nancy "
        "Nathalie Olivia Patricia Petra Priya Putri Sabine Sandra Sarah Siti Sofia Sophie Susan "
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Αικατερίνη Ελένη Μαρία Σοφία"
    ).split(),
    "male": (
        "Agus Ahmed Alexander Andreas Andrew Anthony Antonio Bob Brian Budi Carlos Charles "
        "Christopher Daniel David Edward François George Hans Henry Jacques James Javier Jean John "
        "José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas "
        "Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang "
        "Александр Алексей Андрей Дмитрий Иван Михаил Сергей Γεώργιος Δημήτρης Ιωάννης Νίκος"
    ).split(),
}
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Ibu".split(),
    "male": "Mr Herr Monsieur Señor Sr Bapak".split(),
    "given": "Dr Prof".split(),
}
_ALL_GIVEN = [name for names in GIVEN_NAMES.values() for name in names]
_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
# Context words that appear before, within and after a name.
_GREETING_WORDS = "Dear Hello Hi Regards Sincerely Hallo Bonjour Hola".split()
_NAME_PARTICLES = "al bin binti da de del della den der di du la le van von".split()
_SPEECH_VERBS = "asked replied said says wrote".split()
# Always treated as common words, even if the corpus is too small to detect them by frequency.
_STOPWORDS = (
    "After An And As Ask At But By Call Contact For From If In Of On So The Then This To When With"
).split()
# Words that mark a span as a non-person entity.
_NON_PERSON_WORDS = (
    "Act Avenue Bank City Commons Company Corporation Foundation Inc Institute Kingdom Licence "
    "License Ltd Republic Reserved Road States Street University"
).split()
# Minimum lower-case ratio for a common word. Each spelling is counted once per text.
_LOWER_CASE_RATIO_THRESHOLD = 0.25


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(form for word in words for form in (word, word.upper()))})"


_NAME_SEPARATOR = (
    rf"(?:-|(?: {_regex_alternation(_NAME_PARTICLES)}){{0,2}} (?:\p{{Lu}}\. ){{0,2}})"
)
_CONTINUATION_LOOKAHEAD = (
    rf"(?=\p{{Lu}}\S{{0,99}}+ (?:\p{{Lu}}|{'|'.join(_NAME_PARTICLES + _SPEECH_VERBS)}))"
)
_NAME_SPAN_PATTERN = (
    rf"{_CONTINUATION_LOOKAHEAD}{START}(?:{_regex_alternation(_GREETING_WORDS)},? )?(?:{_regex_alternation(_ALL_TITLES)}\.? ){{0,3}}"
    rf"{CAPITALISED_WORD}(?:, {_regex_alternation(_ALL_GIVEN)})?(?:{_NAME_SEPARATOR}{CAPITALISED_WORD}){{0,7}}"
    rf"(?: {_regex_alternation(_SPEECH_VERBS)})?{END}"
)
# Count only standalone words, because addresses and paths also contain names in lower case.
_STANDALONE_WORD_PATTERN = r"\p{L}(?<!\S.)\p{L}*+(?=[.,;:!?]?(?!\S))"


def extract_candidate_spans(text: Column) -> Column:
    """Return the distinct spans that may contain a name, including their context words."""
    spans = regexp_extract_all(text, lit(_NAME_SPAN_PATTERN), 0)
    return array_distinct(F.filter(spans, lambda span: span.contains(" ")))


def extract_name_parts(texts: DataFrame) -> DataFrame:
    """Return each lower-cased name part (`value`) and its `kind` per (doc_id, row_key).

    The kind is female, male or given for a first name, and surname otherwise. If a word has
    several kinds within a text, they take precedence in that order.
    """
    spans = texts.select(
        "doc_id", "row_key", explode(extract_candidate_spans(col("text"))).alias("run")
    )
    spans = stage(spans, "runs")
    words = (
        spans.select("run")
        .distinct()
        .selectExpr("run", "posexplode(split(run, '[.]? '))")
    )
    words = words.selectExpr(
        "run", "pos", "col AS word", "lower(replace(col, ',')) AS value"
    )
    words = stage(words, "run-words")
    word_struct = struct(
        "pos", "word", "value", col("ordinary").isNotNull().alias("ordinary")
    )
    classified_spans = (
        lookup_join(words, find_common_words(texts, words), ["value"], "left")
        .groupBy("run")
        .agg(sort_array(collect_list(word_struct)).alias("words"))
        .withColumn("parts", with_pushdown_barrier(_filter_name_parts(col("words"))))
        .select(
            "run",
            with_pushdown_barrier(
                _classify_name_parts(col("words"), col("parts"))
            ).alias("name"),
        )
    )
    kind_priority = expr(
        "array_position(array('female', 'male', 'given', 'surname'), kind)"
    )
    return (
        lookup_join(
            spans, stage(classified_spans.filter("name IS NOT NULL"), "names"), ["run"]
        )
        .select("doc_id", "row_key", inline("name"))
        .withColumn("value", explode(split("value", "-")))
        .groupBy("doc_id", "row_key", "value")
        .agg(min_by("kind", kind_priority).alias("kind"))
    )


def find_common_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return (value, ordinary) for the `words` that often appear in lower case across `texts`."""
    vocabulary = stage(words.select("value").distinct(), "run-vocabulary")
    spellings = array_distinct(
        regexp_extract_all("text", lit(_STANDALONE_WORD_PATTERN), 0)
    )
    occurrences = texts.select(explode(spellings).alias("word")).withColumn(
        "value", lower("word")
    )
    if fits_broadcast(vocabulary):
        occurrences = occurrences.join(broadcast(vocabulary), "value", "left_semi")
    lower_case_ratio = avg((col("word") == col("value")).cast("int"))
    flagged_words = occurrences.groupBy("value").agg(
        (lower_case_ratio >= _LOWER_CASE_RATIO_THRESHOLD).alias("ordinary")
    )
    return stage(flagged_words.filter("ordinary"), "ordinary-words")


def _is_in_word_list(word: Column, word_list: Iterable[str]) -> Column:
    return word["value"].rlike(f"^(?:{'|'.join(word_list).lower()})$")


def _infer_gender(word: Column, words_by_gender: dict[str, list[str]]) -> Column:
    return coalesce(
        *(
            when(_is_in_word_list(word, word_list), gender)
            for gender, word_list in words_by_gender.items()
        )
    )


def _filter_name_parts(words: Column) -> Column:
    """Return the words of a span that may be name parts.

    All-caps words are treated as acronyms unless cued by a title or a known given name.
    """
    cues = F.filter(
        words, lambda word: _is_in_word_list(word, _ALL_TITLES + _ALL_GIVEN)
    )
    is_non_person = exists(
        words, lambda word: _is_in_word_list(word, _NON_PERSON_WORDS)
    )

    def is_name_part(word: Column) -> Column:
        is_context = _is_in_word_list(
            word, _ALL_TITLES + _GREETING_WORDS + _SPEECH_VERBS + _STOPWORDS
        )
        is_cued = word["pos"] >= get(cues, 0)["pos"]
        is_proper_noun = ~(
            word["ordinary"] | is_non_person | (word["word"] == upper(word["word"]))
        )
        return word["word"].rlike(r"^\p{Lu}") & ~is_context & (is_proper_noun | is_cued)

    return F.filter(words, is_name_part)


def _classify_name_parts(words: Column, parts: Column) -> Column:
    """Return (value, kind) for each part, or null if the parts do not form a name."""
    title_gender = get(
        array_compact(transform(words, lambda word: _infer_gender(word, TITLES))), 0
    )
    has_person_context = exists(
        words, lambda word: _is_in_word_list(word, _GREETING_WORDS + _SPEECH_VERBS)
    )
    surname_index = when(get(parts, 0)["word"].endswith(","), 0).otherwise(
        size(parts) - 1
    )

    def classify_part(part: Column, index: Column) -> Column:
        gender = _infer_gender(part, GIVEN_NAMES)
        is_surname = (index == surname_index) & ((size(parts) > 1) | gender.isNull())
        kind = when(is_surname, "surname").otherwise(
            coalesce(gender, title_gender, lit("given"))
        )
        return struct(part["value"].alias("value"), kind.alias("kind"))

    min_parts = when(title_gender.isNotNull() | has_person_context, 1).otherwise(2)
    return when(
        size(array_distinct(parts["value"])) >= min_parts,
        transform(parts, classify_part),
    )
