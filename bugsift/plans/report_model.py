"""The batch job's intermediate results for one folder of tracker tables.

``ReportModel`` builds each step once per run and hands it to the later
ones: attributes -> corpus -> vocabulary -> term scores -> topic terms and
frequent terms -> report points -> clusters. The attached attribute values,
the corpus and the points, which several later steps read, are checkpointed
to the shared checkpoint folder: the change log is aggregated once, a lost
executor does not re-run the cleaning, and later jobs read a fixed input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bugsift.operators import attributes as A
from bugsift.operators import cleaning as C
from bugsift.operators import clusters as K
from bugsift.operators import features as FE
from bugsift.operators import patterns as P
from bugsift.operators import topics as TP
from bugsift.operators import vocabulary as V
from bugsift.session import durable
from bugsift.sources import tables


class ReportModel:
    """Lazily built steps of the batch job over one folder of tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        min_support: float = P.DEFAULT_MIN_SUPPORT,
        topics: int = TP.DEFAULT_TOPICS,
        persist: bool = True,
        reports: DataFrame | None = None,
        history: DataFrame | None = None,
    ):
        """``reports`` and ``history`` stand in for the tables of those names, such as newer versions of them."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.min_support = min_support
        self.topics = topics
        self.persist = persist
        self._reports, self._history = reports, history

    # inputs
    @cached_property
    def reports(self) -> DataFrame:
        return self._reports if self._reports is not None else tables.reports(self.spark, self.tables_dir)

    @cached_property
    def history(self) -> DataFrame:
        return self._history if self._history is not None else tables.history(self.spark, self.tables_dir)

    @cached_property
    def words(self) -> DataFrame:
        return tables.word_lists(self.spark, self.tables_dir)

    # attributes and text
    @cached_property
    def attached(self) -> DataFrame:
        # Read by the corpus, the term rules, the ratings and the category lookups: checkpointing
        # it once means the change log, the largest table, is aggregated once per run.
        # assigned_to rides along for case assignment, so no later step re-reads the log.
        attached = A.attach_attributes(self.reports, self.history, A.SCORED_ATTRIBUTES + ("assigned_to",))
        return durable(attached) if self.persist else attached

    @cached_property
    def corpus(self) -> DataFrame:
        corpus = C.build_corpus(A.report_text(self.attached), self.words)
        return durable(corpus) if self.persist else corpus

    @cached_property
    def counts(self) -> DataFrame:
        return V.term_counts(self.corpus)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return V.build_vocabulary(self.counts)

    @cached_property
    def sizes(self) -> DataFrame:
        return V.corpus_size(self.corpus, self.counts)

    @cached_property
    def size_values(self) -> tuple[int, int]:
        row = self.sizes.first()
        return int(row["n_docs"]), int(row["n_terms"])

    @property
    def n_docs(self) -> int:
        return self.size_values[0]

    @property
    def n_terms(self) -> int:
        return self.size_values[1]

    # term scores
    @cached_property
    def frequencies(self) -> DataFrame:
        return V.term_frequencies(self.corpus)

    @cached_property
    def rules(self) -> DataFrame:
        return FE.term_rules(self.frequencies, self.attached)

    @cached_property
    def scores(self) -> DataFrame:
        return FE.term_scores(self.rules)

    @cached_property
    def vectors(self) -> DataFrame:
        return FE.document_vectors(self.scores, self.vocabulary, self.n_terms)

    # topic terms and frequent terms
    @cached_property
    def topic_terms(self) -> DataFrame:
        return TP.standin_topic_terms(self.scores, self.n_terms, self.topics)

    @cached_property
    def frequent(self) -> DataFrame:
        return P.frequent_terms(self.corpus, self.min_support, self.n_docs)

    # ratings and categories
    @cached_property
    def priority(self) -> DataFrame:
        return FE.priority_score(self.attached)

    @cached_property
    def severity(self) -> DataFrame:
        return FE.severity_score(self.attached)

    @cached_property
    def codes(self) -> DataFrame:
        return FE.category_codes(self.history)

    @cached_property
    def encoded(self) -> DataFrame:
        return FE.encode_categories(self.attached, self.codes)

    @cached_property
    def given(self) -> DataFrame:
        return FE.given_value(self.attached, self.encoded)

    # coordinates
    @cached_property
    def evidence(self) -> DataFrame:
        return K.term_evidence(self.corpus, self.topic_terms, self.frequent, self.n_terms)

    @cached_property
    def computed(self) -> DataFrame:
        return K.computed_value(self.attached, self.priority, self.severity, self.evidence)

    @cached_property
    def points(self) -> DataFrame:
        points = K.report_points(self.given, self.computed)
        return durable(points) if self.persist else points

    # clusters from the stand-in centres
    @cached_property
    def centres(self) -> list[tuple[float, float]]:
        return K.standin_centres(self.points, K.DEFAULT_K)

    @cached_property
    def assigned(self) -> DataFrame:
        return K.assign_clusters(self.points, self.centres)

    def clusters_of(self, attached: DataFrame) -> DataFrame:
        """The clusters of other reports, given with their first attribute values.

        Category codes, topic terms, frequent terms and centres stay those of this model; a value without a code adds 0.
        """
        corpus = durable(C.build_corpus(A.report_text(attached), self.words))
        evidence = K.term_evidence(corpus, self.topic_terms, self.frequent, self.n_terms)
        y = K.computed_value(attached, FE.priority_score(attached), FE.severity_score(attached), evidence)
        x = FE.given_value(attached, FE.encode_categories(attached, self.codes))
        return K.assign_clusters(K.report_points(x, y), self.centres)
