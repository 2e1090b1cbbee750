"""Extract event payload fields. Results are null unless the payload is one valid JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, transform, try_variant_get, when

from devpulse.functions.columns import ColumnOrName
from devpulse.functions.json_text import is_string, parse_object


def ref_type(payload: ColumnOrName) -> Column:
    """Return a create event's ref type, usually `repository`, `branch` or `tag`."""
    return parse_object(payload, "ref_type string")["ref_type"]


def branch_name(payload: ColumnOrName) -> Column:
    """Return the name of the created or deleted branch, or null for other ref types."""

    def extract_branch(parsed: Column) -> Column:
        is_branch = (parsed["ref_type"] == "branch") & is_string(parsed["ref"])
        return when(is_branch, parsed["ref"].cast("string"))

    return transform(
        array(parse_object(payload, "ref_type string, ref variant")), extract_branch
    )[0]


def forkee_id(payload: ColumnOrName) -> Column:
    """Return the id of the repository created by a fork event, or null if it is not an integer."""
    return parse_object(payload, "forkee struct<id bigint>")["forkee"]["id"]


def commit_shas(payload: ColumnOrName) -> Column:
    """Return the string `sha` values from a push event's commits array.

    The slower fallback parse runs only in the rare case that the array has non-object elements.
    """
    shas = parse_object(payload, "commits array<struct<sha variant>>")["commits"]["sha"]
    fallback_shas = transform(
        parse_object(payload, "commits array<variant>")["commits"],
        lambda commit: try_variant_get(commit, "$.sha", "variant"),
    )
    return F.filter(coalesce(shas, fallback_shas), is_string).cast("array<string>")


def pull_request(payload: ColumnOrName) -> Column:
    """Parse `action`, `number` and `pull_request.merged`, or return null on a schema mismatch."""
    return parse_object(
        payload, "action string, number long, pull_request struct<merged boolean>"
    )
