"""A corpus: the input tables of one folder and the shared intermediates derived from them.

Jobs that need the panel or a cohort ask the corpus for it. Each intermediate is planned once
per session and input folder; the few that several jobs reuse (mention flags, panel, agency
profile) are persisted so later jobs do not recompute them. Persisted blocks lost with an
executor are rebuilt from lineage.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.plans import panel as P
from uptake.plans import refresh as R
from uptake.session import checkpoint_root, workspace
from uptake.sources.io import VersionedTable, read_table

_LOCK = threading.Lock()
_CORPORA: dict[tuple[int, str], "Corpus"] = {}


def input_state(spark: SparkSession, root: str) -> tuple:
    """Changes when a file of the folder is added, removed or replaced: by name, size and time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root.rstrip("/"))
    mark = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(mark)).first())


class Corpus:
    state: tuple = ()

    def __init__(self, spark: SparkSession, root: str, excluded=R.EXCLUDED_SUBTYPES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.excluded = tuple(excluded)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Corpus":
        """The session's corpus for ``root``, planned anew once any of the folder's files has changed."""
        key = (id(spark), root.rstrip("/"))
        state = input_state(spark, root)
        with _LOCK:
            corpus = _CORPORA.get(key)
            if corpus is None or corpus.spark is not spark or corpus.state != state:
                corpus = cls(spark, root)
                corpus.state = state
                _CORPORA[key] = corpus
            return corpus

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as table ``name`` of this corpus's workspace and read it back."""
        table = VersionedTable(self.spark, workspace(self.spark, self.root, name))
        table.write(df)
        return table.read()

    # raw inputs
    @cached_property
    def rule_stages(self) -> DataFrame:
        return self.table("rule_stages")

    @cached_property
    def rule_documents(self) -> DataFrame:
        return self.table("rule_documents")

    @cached_property
    def document_hits(self) -> DataFrame:
        return self.table("document_hits")

    @cached_property
    def comment_hits(self) -> DataFrame:
        return self.table("comment_hits")

    @cached_property
    def coded_comments(self) -> DataFrame:
        return self.table("coded_comments")

    @cached_property
    def coalitions_coded(self) -> DataFrame:
        return self.table("coalitions_coded")

    @cached_property
    def docket_pages(self) -> DataFrame:
        return self.table("docket_pages")

    # refresh
    @cached_property
    def _validated(self) -> tuple[DataFrame, DataFrame]:
        return R.validate_document_export(self.rule_documents)

    @property
    def documents(self) -> DataFrame:
        return self._validated[0]

    @property
    def quarantine(self) -> DataFrame:
        return self._validated[1]

    @cached_property
    def stages(self) -> DataFrame:
        return R.refresh_documents(self.documents, self.rule_stages, self.excluded)

    @cached_property
    def mentions(self) -> DataFrame:
        return self.written("mentions", R.refresh_mentions(self.document_hits, self.comment_hits, self.excluded))

    @cached_property
    def comment_versions(self) -> DataFrame:
        """Every hit on a comment; :attr:`comments` has the newest version of each."""
        return R.normalize_comment_hits(self.comment_hits)

    @cached_property
    def comments(self) -> DataFrame:
        return R.latest_comments(self.comment_versions)

    @cached_property
    def named_comments(self) -> DataFrame:
        from uptake.plans.organizations import named_comments

        return self._keep(named_comments(self.comments))

    # panel and cohorts
    @cached_property
    def panel(self) -> DataFrame:
        return self.written("panel", P.build_panel(self.stages, self.mentions, self.comment_hits))

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(P.agency_profile(self.panel))

    @cached_property
    def cohorts(self) -> DataFrame:
        return P.stage_cohorts(self.panel, self.profile)

    @cached_property
    def added(self) -> DataFrame:
        return self._keep(P.added_cohort(self.cohorts, self.panel, self.profile))

    @cached_property
    def changes(self) -> DataFrame:
        return P.snippet_changes(self.document_hits, self.mentions)

    @cached_property
    def changed(self) -> DataFrame:
        return self._keep(P.changed_cohort(self.cohorts, self.panel, self.profile, self.changes))

    # hand-coded comments
    @cached_property
    def prepared(self) -> DataFrame:
        from uptake.plans.coded import prepare_coded_comments

        return self._keep(prepare_coded_comments(self.coded_comments, self.comment_hits))

    @cached_property
    def adopting(self) -> DataFrame:
        from uptake.plans.coded import adopting_docket_ids

        return self._keep(adopting_docket_ids(self.added, self.changed, self.comment_hits))

    @cached_property
    def linked(self) -> DataFrame:
        from uptake.plans.coded import link_coded_outcomes

        return self._keep(link_coded_outcomes(self.prepared, self.mentions, self.added, self.changed))

    # models
    @cached_property
    def agency_fit(self):
        from uptake.plans.analysis import fit_agency_effects

        return fit_agency_effects(self.added)

