"""The staging and intermediate models published as named Spark SQL views.

A view defined by SQL text is re-resolved each time it is queried, so it
reads its named inputs as they are then: replacing an input changes what
the view returns without publishing it again. The statements mirror the
DataFrame models in ``operators.models``; tests keep the two equal.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from commitlens.functions.expressions import NO_MESSAGE

VIEW_NAMES = (
    "stg_repository",
    "stg_commit",
    "commit_base",
    "repo_items",
    "my_repo_items",
    "repo_daily_commit_summary",
)


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslash and quote escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_mine_sql(email: str, me: str) -> str:
    """SQL form of ``functions.is_mine``: trimmed, ASCII-folded LIKE, never NULL."""
    folded = me.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    pattern = _sql_string(folded.replace("\\", "\\\\"))
    upper, lower = _sql_string(string.ascii_uppercase), _sql_string(string.ascii_lowercase)
    return f"coalesce(translate(trim({email}), {upper}, {lower}) LIKE {pattern}, false)"


def view_statements(repositories: str, commits: str, me: str) -> dict[str, str]:
    """``SELECT`` text of each view over the named raw inputs."""
    mine = is_mine_sql("committer_email", me)
    return {
        "stg_repository": f"""SELECT id AS repository_id, name AS repo_name,
            full_name AS repo_full_name, description AS repo_description, fork AS is_fork,
            archived AS is_archived, homepage AS homepage_url, language AS primary_language,
            default_branch, created_at, watchers_count, forks_count, owner_id AS owner_user_id,
            private AS is_private, _fivetran_synced FROM {repositories}""",
        "stg_commit": f"""SELECT sha AS commit_sha, repository_id, author_name, author_email,
            author_date AS authored_at, committer_name, committer_email,
            committer_date AS committed_at, message AS commit_message, _fivetran_synced
            FROM {commits}""",
        "commit_base": f"""SELECT commit_sha, repository_id, committer_name,
            CAST(committed_at AS TIMESTAMP_NTZ) AS committed_at,
            coalesce(commit_message, {_sql_string(NO_MESSAGE)}) AS commit_message,
            {mine} AS is_mine FROM stg_commit""",
        "repo_items": f"""SELECT r.repository_id, r.repo_name, r.repo_full_name, r.created_at,
            c.commit_sha, c.authored_at, c.committed_at, c.commit_message,
            {is_mine_sql('c.committer_email', me)} AS is_mine
            FROM stg_repository r JOIN stg_commit c ON r.repository_id = c.repository_id""",
        "my_repo_items": "SELECT * FROM repo_items WHERE is_mine",
        "repo_daily_commit_summary": f"""SELECT repository_id, commit_date,
            count(1) AS commit_count, count_if(is_mine) AS my_commit_count
            FROM (SELECT repository_id, to_date(CAST(committed_at AS TIMESTAMP_NTZ)) AS commit_date,
                         {mine} AS is_mine FROM stg_commit)
            GROUP BY repository_id, commit_date""",
    }


def publish_model_views(
    spark: SparkSession, repositories: str, commits: str, me: str
) -> DataFrame:
    """Register the six views over the named inputs; store no rows.

    ``repositories`` and ``commits`` name tables or views with the raw
    columns. Returns ``(view_name, row_count)``, counted through each name.
    """
    for name, body in view_statements(repositories, commits, me).items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {body}")
    counts = " UNION ALL ".join(
        f"SELECT {_sql_string(name)} AS view_name, count(1) AS row_count FROM {name}"
        for name in VIEW_NAMES
    )
    return spark.sql(counts)


def publish_source(spark: SparkSession, name: str, path: str, columns: list[str],
                   fmt: str = "parquet") -> None:
    """Register a raw input by name as a view that lists its files when queried."""
    select = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {select} FROM {fmt}.`{path}`")
