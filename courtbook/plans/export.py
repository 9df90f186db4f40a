"""Export job: write every endpoint response as JSON for a static host or a key-value store.

Each endpoint gets a JSON Lines folder. A record holds `doc_key`, the `request` parameter values
and the full response in `answer`: an object for "team" and "player", and an array otherwise.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, lit, size
from pyspark.sql.types import ArrayType

from courtbook.functions.strict_json import WRITE_OPTIONS
from courtbook.operators.execution import run_concurrently
from courtbook.operators.ordered import ROW_NO, collect_in_order
from courtbook.reports.endpoints import ENDPOINTS, Endpoint
from courtbook.schemas.types import INT, TEXT, struct
from courtbook.sources.archive import Tables
from courtbook.sources.store import Store

_DATASET = "documents"


def documents(tables: Tables, endpoint: Endpoint) -> DataFrame:
    """Build one document for each request to `endpoint` that has a non-empty response."""
    request = array(*endpoint.parameters).cast(ArrayType(TEXT)).alias("request")
    results = endpoint.answer_all(tables)
    if ROW_NO in results.columns:
        item = F.struct(*[name for name in results.columns if name != ROW_NO])
        responses = results.groupBy(*endpoint.parameters).agg(
            count("*").cast("int").alias("n_items"),
            collect_in_order(item, ROW_NO).alias("answer"),
        )
        # Without parameters this is a global aggregate, which returns a row even for empty input.
        responses = responses.filter(col("n_items") > 0)
    else:
        n_items = size("stats") if "stats" in results.columns else lit(1)
        responses = results.withColumns(
            {"n_items": n_items, "answer": F.struct(*results.columns)}
        )
    doc_key = (
        concat_ws("/", *endpoint.parameters) if endpoint.parameters else lit("all")
    )
    return responses.select(doc_key.alias("doc_key"), request, "n_items", "answer")


def export_answers(tables: Tables, output: Store) -> str:
    """Write all documents, atomically replace the previous export, and return the new path."""
    export_path = output.new_path(_DATASET)

    def write_endpoint(name: str) -> None:
        writer = documents(tables, ENDPOINTS[name]).write.options(**WRITE_OPTIONS)
        writer.json(f"{export_path}/{name}")

    run_concurrently(tables.spark, write_endpoint, ENDPOINTS)
    output.commit({_DATASET: [export_path]})
    return export_path


def list_documents(output: Store) -> DataFrame:
    """List every document in the current export with its response's item count."""
    (export_path,) = output.paths(_DATASET)
    reader = output.spark.read.schema(struct(doc_key=TEXT, n_items=INT))
    endpoint_documents = [
        reader.json(f"{export_path}/{name}").select(lit(name).alias("endpoint"), "*")
        for name in ENDPOINTS
    ]
    return reduce(DataFrame.unionByName, endpoint_documents)
