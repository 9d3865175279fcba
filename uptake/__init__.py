"""uptake: measure how a phrase travels from public comments into draft and final rules.

The library is a set of Spark DataFrame jobs. Raw exports of rulemaking documents, search hits
and public comments are harmonized into a docket-by-stage panel; drafts are paired with finals
to find text that was added or changed; rates are tabulated by period, agency and organization;
and logit and least-squares models with fixed effects and clustered errors are fitted as
distributed aggregations whose only driver-side state is a small k-by-k system.

Subpackages:
    sources    declared schemas, readers, versioned table writes, CSV export, JDBC reads
    functions  Column-to-Column helpers (text cleaning, dates, eras, labels)
    operators  reusable DataFrame operators (null-safe joins, top-per-key, fills, pivots, sketches)
    plans      the domain jobs: refresh, panel, cohorts, rates, comments, coded comments
    models     design matrices, logit and OLS fits, clustered errors, scenarios, model tables
    streaming  Structured Streaming jobs over the comment table
"""

__all__ = ["functions", "operators", "sources", "plans", "models", "streaming", "jobs"]
