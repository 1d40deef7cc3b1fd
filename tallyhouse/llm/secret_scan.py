"""Detect credentials in text with broad regexes and a random forest that drops false positives.

The forest is trained with MLlib on labeled findings and compiled to a single SQL expression, so
scanning uses only built-in functions.
"""

import string
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    substr,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import with_pushdown_barrier, sql_text, string_array
from tallyhouse.llm.documents import select_texts
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import scratch_path, short_lived_scratch, stage

_ASSIGNMENT_PATTERN = r"""[=:][ \t]*+["']?"""
_PEM_BOUNDARY_TEMPLATE = r"-----{} [A-Z ]{{0,20}}PRIVATE KEY-----"
# Matches a PEM private key, any long token, the password in a URL, or a quoted or unquoted value
# of at least six characters after an equals sign or colon.
CANDIDATE_PATTERN = "|".join(
    [
        _PEM_BOUNDARY_TEMPLATE.format("BEGIN")
        + r"[\w+/=\s]++"
        + _PEM_BOUNDARY_TEMPLATE.format("END"),
        r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{16,}+){0,2}(?:={1,2}+(?![\"']?\w))?",
        r""":(?<=://[^\s:/@]{1,64}:)[^\s"'/]{6,}(?=@)""",
        r"""[=:][ \t]*+(?:"[^\s"]{6,}+(?=")|'[^\s']{6,}+(?='))""",
        _ASSIGNMENT_PATTERN + r"""(?!//)[^\s"',;]{6,}+""",
    ]
)
_CONTEXT_CHARACTERS, _NEIGHBOURS = 60, 3
_SHORTEST_WORD, _LONGEST_WORD = 3, 10
# Words common in placeholders and identifiers, added to the dictionary regardless of the corpus.
_CODE_WORDS = (
    "access account api auth change client config default dummy example false here insert key "
    "name none null password redacted replace sample secret string test token true user value your"
).split()
# A dictionary word must occur at least this many times as often as expected from random letters.
_SIGNIFICANCE_FACTOR = 10
_TRAINING_TASKS = 4
_CONTEXT_COLUMNS = ["before", "after", "path"]


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner: a dictionary, context word scores (word, alarm) and the forest as SQL."""

    dictionary: DataFrame
    cues: DataFrame
    forest: str = "1D"

    def scan(
        self, docs: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return findings as doc_id, start (0-based, code points), length, probability and secret.

        `path` names the column with the document's source path; null is treated as an empty path.
        Null and empty texts have no findings, and long texts are never truncated. The threshold is
        inclusive. Duplicate rows are reported once, and rows with a shared or null doc_id are each
        scanned on their own text. Other columns are ignored, and empty input returns no rows.
        """
        scored = self.score(extract_candidates(docs, path)).filter(
            col("probability") >= threshold
        )
        return scored.selectExpr(
            "doc_id",
            "start",
            "length(candidate) AS length",
            "probability",
            "candidate AS secret",
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the predicted probability to rows of (candidate, before, after, path)."""
        return (
            self.describe(candidates)
            .withColumn("probability", with_pushdown_barrier(self.forest))
            .drop("f")
        )

    def describe(self, candidates: DataFrame) -> DataFrame:
        """Add `f`, the feature array for each candidate and its context.

        A credential can appear in any number of documents, so word lookups run once per distinct
        candidate and context. The rows are staged in scratch storage until the application ends.
        """
        candidate_key = xxhash64(to_json(array("candidate", *_CONTEXT_COLUMNS)))
        candidates = stage(candidates.withColumn("_case", candidate_key), "candidates")
        distinct_candidates = candidates.select(
            "_case", "candidate", *_CONTEXT_COLUMNS
        ).distinct()
        word_features = self._coverage(distinct_candidates).join(
            self._alarms(distinct_candidates), "_case", "full"
        )
        char_classes = (
            f"translate(candidate, '{string.ascii_letters}{string.digits}', "
            f"'{'a' * 26}{'A' * 26}{'0' * 10}')"
        )
        count_exprs = [
            f"regexp_count({char_classes}, 'a+|A+|0+|[^aA0]+') - 1",
            "regexp_count(candidate, '[0-9]')",
            "regexp_count(candidate, '[A-Z]')",
            "regexp_count(candidate, '[^A-Za-z0-9]')",
            "regexp_count(candidate, '[0-9a-fA-F]')",
            r"regexp_count(candidate, r'(.)(?=\1)')",
            "coalesce(_covered, 0)",
        ]
        features = [
            "length(candidate)",
            *(f"({count}) / greatest(length(candidate), 1)" for count in count_exprs),
            f"int(coalesce(before, '') RLIKE {sql_text(_ASSIGNMENT_PATTERN + '$')})",
            *(
                f"coalesce(_alarms[{n}], 0)"
                for n in range(2 * len(_CONTEXT_WORD_EXPRESSIONS))
            ),
        ]
        return (
            lookup_join(
                candidates, stage(word_features, "looked-up"), ["_case"], "left"
            )
            .withColumn(
                "f",
                with_pushdown_barrier(
                    f"cast(array({', '.join(features)}) AS array<double>)"
                ),
            )
            .drop(*word_features.columns)
        )

    def _coverage(self, candidates: DataFrame) -> DataFrame:
        """Count the characters of each candidate that are covered by dictionary words."""
        lookaheads = f"regexp_extract_all(lower(candidate), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1)"
        substrings = (
            candidates.selectExpr(
                "_case", f"posexplode({lookaheads}) AS (start, letters)"
            )
            .filter(length("letters") >= _SHORTEST_WORD)
            .withColumn(
                "size", expr(f"explode(sequence({_SHORTEST_WORD}, length(letters)))")
            )
            .withColumn("word", left("letters", "size"))
        )
        matched = lookup_join(substrings, self.dictionary, ["word"], "left_semi")
        positions = matched.selectExpr(
            "_case", "explode(sequence(start, start + size - 1)) AS place"
        )
        return positions.groupBy("_case").agg(count_distinct("place").alias("_covered"))

    def _alarms(self, candidates: DataFrame) -> DataFrame:
        """Return the maximum and minimum word score in each context of each candidate."""
        contexts = candidates.selectExpr(
            "_case", f"posexplode(array({', '.join(_CONTEXT_WORD_EXPRESSIONS)}))"
        )
        words = contexts.selectExpr("_case", "pos AS side", "explode(col) AS word")
        agg_exprs = (
            agg_func(when(col("side") == context_index, col("alarm")))
            for context_index in range(len(_CONTEXT_WORD_EXPRESSIONS))
            for agg_func in (F.max, F.min)
        )
        scored_words = lookup_join(words, self.cues, ["word"])
        return scored_words.groupBy("_case").agg(array(*agg_exprs).alias("_alarms"))


def _split_words_sql(column: str) -> str:
    words_sql = f"regexp_extract_all(coalesce({column}, ''), '[A-Z]?[a-z]+|[A-Z]+', 0)"
    return f"transform({words_sql}, word -> lower(word))"


# Context words, nearest first. Words from the path are prefixed with a slash.
_WORDS_BEFORE = f"slice(reverse({_split_words_sql('before')}), 1, {_NEIGHBOURS})"
_WORDS_AFTER = f"slice({_split_words_sql('after')}, 1, {_NEIGHBOURS})"
_PATH_WORDS = f"transform({_split_words_sql('path')}, word -> '/' || word)"
_CONTEXT_WORD_EXPRESSIONS = (
    _WORDS_BEFORE,
    f"slice({_WORDS_BEFORE}, 1, 1)",
    _WORDS_AFTER,
    _PATH_WORDS,
)


def extract_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract possible credentials as doc_id, start, candidate, before, after and path.

    Label some of these rows with a boolean `is_secret` column to create training data.
    """
    texts = select_texts(docs, col(path).cast("string").alias("path"))
    matched = texts.withColumn(
        "matches",
        with_pushdown_barrier(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)),
    ).filter("size(matches) > 0")
    exploded = matched.withColumn(
        "gaps", with_pushdown_barrier(split("text", CANDIDATE_PATTERN))
    ).selectExpr(
        "doc_id",
        "row_key",
        "path",
        f"""inline(transform(matches, (found, n) -> named_struct(
            'place', n, 'found', found, 'advance', length(gaps[n]) + length(found),
            'before', right(gaps[n], {_CONTEXT_CHARACTERS}),
            'after', left(gaps[n + 1], {_CONTEXT_CHARACTERS}))))""",
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc_id", "row_key", "path").orderBy("place")
    )
    prefix = regexp_extract("found", f"^{_ASSIGNMENT_PATTERN}", 0)
    candidate = substr("found", length(prefix) + 1)
    return exploded.distinct().select(
        "doc_id",
        (end_offset - length(candidate)).alias("start"),
        candidate.alias("candidate"),
        concat("before", prefix).alias("before"),
        "after",
        "path",
    )


def build_corpus_dictionary(docs: DataFrame) -> DataFrame:
    """Build a dictionary of (word, count) for a corpus of any size, using the letters a to z.

    A large corpus contains every short string somewhere, so only words that occur significantly
    more often than chance are kept. Letters inside a longer token, such as a key, are ignored.
    """
    word_pattern = (
        rf"(?<![\w+/=])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\w+/])"
    )
    words = docs.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    )
    counts = stage(words.groupBy(lower("word").alias("word")).count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(
        col("count") >= _SIGNIFICANCE_FACTOR * total / F.pow(26.0, length("word"))
    )


def train_scanner(
    findings: DataFrame,
    dictionary: DataFrame,
    max_examples: int = 20_000,
    trees: int = 15,
    depth: int = 7,
) -> SecretScanner:
    """Train a scanner on labeled findings: candidate, before, after, path and is_secret.

    Uses at most `max_examples` distinct findings, sampled by hash. Rows with a null candidate or
    label are dropped. Unless both classes are present, the scanner reports every candidate.

    Half of the findings are used to score context words and the other half to train the forest.
    This avoids target leakage, so the forest learns that scores of rare words are unreliable.
    """
    spark = findings.sparkSession
    columns = ["candidate", *_CONTEXT_COLUMNS, "is_secret"]
    labeled = (
        findings.select(columns).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    examples = stage(
        labeled.orderBy(xxhash64(*columns)).limit(max_examples), "findings"
    )
    positive_rate = examples.agg(avg(col("is_secret").cast("int"))).first()[0] or 0
    in_scoring_split = xxhash64(*columns) % 2 == 0
    code_words = spark.range(1).select(explode(string_array(_CODE_WORDS)))
    word_scores = stage(
        _score_context_words(examples.filter(in_scoring_split), positive_rate), "cues"
    )
    scanner = SecretScanner(dictionary.select("word").union(code_words), word_scores)
    if (
        positive_rate in (0, 1)
        or (train_df := examples.filter(~in_scoring_split)).isEmpty()
    ):
        return scanner
    with short_lived_scratch(spark):
        model = fit_forest(stage(scanner.describe(train_df), "features"), trees, depth)
        return replace(scanner, forest=forest_to_sql(spark, model))


def _score_context_words(examples: DataFrame, share: float) -> DataFrame:
    """Score each context word by how significantly its secret rate exceeds base rate `share`."""
    words = f"explode(array_distinct(concat({', '.join(_CONTEXT_WORD_EXPRESSIONS)}))) AS word"
    excess_positives = count_if("is_secret") - share * F.count("*")
    score = (excess_positives / sqrt(F.count("*"))).alias("alarm")
    return examples.selectExpr(words, "is_secret").groupBy("word").agg(score)


def fit_forest(
    features_df: DataFrame, trees: int, depth: int
) -> RandomForestClassificationModel:
    """Fit a random forest that predicts `is_secret` from `f`, independent of input row order."""
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.4",
        seed=0,
    )
    sorted_df = features_df.repartition(_TRAINING_TASKS, "f").sortWithinPartitions(
        "f", "is_secret"
    )
    label = col("is_secret").cast("double").alias("label")
    return classifier.fit(
        sorted_df.select(array_to_vector("f").alias("features"), label)
    )


def forest_to_sql(spark: SparkSession, model: RandomForestClassificationModel) -> str:
    """Compile the forest's mean tree probability to a SQL expression over the feature array `f`."""
    path = scratch_path(spark, "forest")
    num_trees = model.getNumTrees
    model.save(path)
    node_rows = spark.read.parquet(f"{path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
        condition = f"f[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    trees_sql = ", ".join(node_to_sql(tree_id, 0) for tree_id in range(num_trees))
    return f"aggregate(array({trees_sql}), 0D, (total, vote) -> total + vote) / {num_trees}"
