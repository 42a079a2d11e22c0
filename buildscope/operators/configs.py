"""Pipeline configs: choose each started run's config file, parse it to typed
steps (reporting errors instead of dropping rows), and expand the declared
steps to one row per (stage, member).

Only the text parsing runs in Python, as an Arrow-batched pandas UDF that
turns each document into normalised JSON; typing, exploding and all joins
and aggregates are Spark expressions.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from buildscope import schemas
from buildscope.functions import columns as C

# Config file names in order of preference; names compare exactly.
CONFIG_NAMES = [".pipeline.yml", ".pipeline.yaml", ".pipeline.json"]

DEFAULT_IMAGE = "node:18-alpine"


def pick_configs(files: DataFrame, run_events: DataFrame) -> DataFrame:
    """The one config file each started run uses, by presence only.

    One row per run with a started event.  A broken ``.pipeline.yml`` still
    wins over a valid ``.pipeline.json``; runs with none get ``no_config``.
    """
    started = (run_events.filter(F.col("kind") == "started")
               .select("run_id").distinct())
    prio = F.when(F.col("file_name") == CONFIG_NAMES[0], 1) \
        .when(F.col("file_name") == CONFIG_NAMES[1], 2) \
        .when(F.col("file_name") == CONFIG_NAMES[2], 3)
    chosen = (files.filter(F.col("file_name").isin(*CONFIG_NAMES))
              .groupBy("run_id")
              .agg(F.min_by(F.struct("file_name", "content"), prio).alias("c")))
    return (started.join(chosen, "run_id", "left")
            .select("run_id", F.col("c.file_name").alias("file_name"),
                    F.col("c.content").alias("content"),
                    F.when(F.col("c").isNull(), F.lit("no_config")).alias("error")))


def _yaml12_loader():
    """A safe YAML loader with YAML 1.2 core-schema scalars.

    Booleans are only true/false (any case variant the core schema allows),
    so ``on`` and ``yes`` stay text; integers are decimal, 0o octal or 0x hex;
    duplicate mapping keys are an error, as the YAML spec requires.
    """
    import yaml

    class Yaml12Loader(yaml.SafeLoader):
        pass

    Yaml12Loader.yaml_implicit_resolvers = {}
    resolvers = [
        ("tag:yaml.org,2002:null", r"^(?:~|null|Null|NULL|)$", list("~nN") + [""]),
        ("tag:yaml.org,2002:bool", r"^(?:true|True|TRUE|false|False|FALSE)$", list("tTfF")),
        ("tag:yaml.org,2002:int", r"^(?:[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+)$",
         list("-+0123456789")),
        ("tag:yaml.org,2002:float",
         r"^(?:[-+]?(?:\.[0-9]+|[0-9]+(?:\.[0-9]*)?)(?:[eE][-+]?[0-9]+)?"
         r"|[-+]?\.(?:inf|Inf|INF)|\.(?:nan|NaN|NAN))$", list("-+.0123456789")),
    ]
    for tag, pattern, first in resolvers:
        Yaml12Loader.add_implicit_resolver(tag, re.compile(pattern), first)

    def construct_int(loader, node):
        text = loader.construct_scalar(node)
        if text.startswith("0o"):
            return int(text[2:], 8)
        if text.startswith("0x"):
            return int(text[2:], 16)
        return int(text)

    def construct_mapping(loader, node, deep=False):
        loader.flatten_mapping(node)
        out = {}
        for key_node, value_node in node.value:
            key = loader.construct_object(key_node, deep=deep)
            if key in out:
                raise yaml.constructor.ConstructorError(
                    None, None, f"duplicate key {key!r}", key_node.start_mark)
            out[key] = loader.construct_object(value_node, deep=deep)
        return out

    Yaml12Loader.add_constructor("tag:yaml.org,2002:int", construct_int)
    Yaml12Loader.add_constructor("tag:yaml.org,2002:map", construct_mapping)
    return Yaml12Loader


def _text(v):
    """A scalar as text, the way a JavaScript template would show it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, default=str)


def _decl(entry):
    if not isinstance(entry, dict):
        return {"name": None, "command": None, "image": None}
    return {k: _text(entry.get(k)) for k in ("name", "command", "image")}


def parse_config_text(file_name, content, loader=None):
    """(error, steps as JSON text) for one config document."""
    if content is None:
        return "no_config", None
    if content.strip() == "":
        return "empty_config", None
    try:
        if file_name.endswith(".json"):
            doc = json.loads(content)
        else:
            import yaml
            doc = yaml.load(content, Loader=loader or _yaml12_loader())
    except Exception:
        return "parse_error", None
    if doc is None:
        return "empty_config", None
    steps = doc.get("steps") if isinstance(doc, dict) else None
    if steps is None:
        steps = []
    if not isinstance(steps, list):
        return "bad_steps", None
    out = []
    for entry in steps:
        item = _decl(entry)
        par = entry.get("parallel") if isinstance(entry, dict) else None
        item["parallel"] = [_decl(m) for m in par] if isinstance(par, list) else None
        out.append(item)
    return None, json.dumps(out)


PARSED = T.StructType([T.StructField("error", T.StringType()),
                       T.StructField("steps_json", T.StringType())])


@F.pandas_udf(PARSED)
def _parse_udf(file_name: pd.Series, content: pd.Series) -> pd.DataFrame:
    loader = _yaml12_loader()
    res = [parse_config_text(f, c, loader) if f is not None else ("no_config", None)
           for f, c in zip(file_name, content)]
    return pd.DataFrame(res, columns=["error", "steps_json"])


def parse_configs(picked: DataFrame) -> DataFrame:
    """Typed steps of every picked config, with an error column.

    no_config (as picked), parse_error, empty_config (empty or null
    document), bad_steps (steps present but not a list); missing or null
    steps give an empty list.  steps is null on error.  Many runs share one
    config, so each distinct text is parsed once and joined back.
    """
    keyed = picked.withColumn("_kind", F.when(F.col("file_name").endswith(".json"), ".json").otherwise(".yml"))
    # non-deterministic, so that Spark doesn't run it again for a filter on its result
    parse = _parse_udf.asNondeterministic()
    texts = (keyed.filter(F.col("error").isNull()).select("_kind", "content").distinct()
             .withColumn("_p", parse("_kind", "content"))
             .select(F.col("_kind").alias("_k"), F.col("content").alias("_c"), "_p"))
    p = keyed.join(texts, F.col("error").isNull() & (F.col("_kind") == F.col("_k"))
                   & F.col("content").eqNullSafe(F.col("_c")), "left")
    error = F.coalesce(F.col("error"), F.col("_p.error"))
    steps = F.when(error.isNull(), F.from_json(F.col("_p.steps_json"), schemas.CONFIG_STEPS))
    return p.select("run_id", "file_name", error.alias("error"),
                    F.size(steps).cast("int").alias("n_stages"), steps.alias("steps")) \
        .withColumn("n_stages", F.when(F.col("error").isNull(), F.col("n_stages")))


def expand_steps(parsed: DataFrame) -> DataFrame:
    """One row per declared step: stage, member, parallel flag and image.

    A stage whose parallel is a list yields its members (none if empty);
    any other stage yields itself as member 0.  valid is false when name or
    command is missing.
    """
    ok = parsed.filter(F.col("error").isNull())
    stages = ok.select("run_id", F.posexplode("steps").alias("stage_no", "s"))
    single = F.array(F.struct(F.col("s.name").alias("name"), F.col("s.command").alias("command"),
                              F.col("s.image").alias("image")))
    members = F.when(F.col("s.parallel").isNotNull(), F.col("s.parallel")).otherwise(single)
    rows = stages.select("run_id", "stage_no", F.col("s.parallel").isNotNull().alias("is_parallel"),
                         F.posexplode(members).alias("member_no", "m"))
    return rows.select("run_id", F.col("stage_no").cast("int").alias("stage_no"),
                       F.col("member_no").cast("int").alias("member_no"), "is_parallel",
                       F.col("m.name").alias("name"), F.col("m.command").alias("command"),
                       C.or_default(F.col("m.image"), DEFAULT_IMAGE).alias("image"),
                       (F.col("m.name").isNotNull() & F.col("m.command").isNotNull())
                       .alias("valid"))


def image_usage(expanded: DataFrame) -> DataFrame:
    """Declared steps, runs and parallel steps per container image."""
    return (expanded.groupBy("image")
            .agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("run_id").alias("runs"),
                 F.count(F.when(F.col("is_parallel"), 1)).alias("parallel_steps")))


PICK_CONFIGS_SQL = """
WITH started AS (SELECT DISTINCT run_id FROM run_events WHERE kind = 'started'),
f AS (
  SELECT DISTINCT run_id, file_name, content,
         CASE file_name WHEN '.pipeline.yml' THEN 1 WHEN '.pipeline.yaml' THEN 2 ELSE 3 END AS prio
  FROM config_files WHERE file_name IN ('.pipeline.yml', '.pipeline.yaml', '.pipeline.json')
),
c AS (SELECT run_id, arg_min(file_name, prio) AS file_name, arg_min(content, prio) AS content
      FROM f GROUP BY run_id)
SELECT s.run_id, c.file_name, c.content, CASE WHEN c.run_id IS NULL THEN 'no_config' END AS error
FROM started s LEFT JOIN c ON c.run_id = s.run_id
"""
