"""Pipeline arguments of planned runs, from manifest entries kept as JSON documents.

An entry's own arguments may be any JSON, and must reach the pipeline with their
types and number forms unchanged, so entries are read and written as JSON in
Arrow batches rather than through typed columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.json_text import Number, canonical_json, merged, read_object, shortest_number
from runlens.operators.manifest import VALID_PRESETS

CONFIG_ARGUMENTS = ("train_data_secret_name", "train_data_bucket_name", "top_n")
PRESET_KEYS = ("presets", "preset")
# Settings of a config that hold a JSON object as text, for all kinds of runs.
RUN_SETTINGS = ("environment_identity", "orchestrator_options")


class Rejected(ValueError):
    """Why an entry gives no runs."""


def blank(value) -> bool:
    return value is None or (isinstance(value, str) and not value.strip())


def manifest_entry(text: str) -> dict:
    entry = read_object(text)
    if entry is None:
        raise Rejected("entry is no JSON object")
    return entry


def entry_overrides(entry: dict) -> dict:
    """The arguments that an entry sets itself, under either of their two names."""
    own = (entry.get(k) for k in ("pipeline_arguments", "pipeline_params"))
    return next((x for x in own if x and isinstance(x, dict)), {})


def entry_problem(entry: dict, timeseries: bool) -> str | None:
    """The first field that the entry's kind of task needs and that it lacks."""
    if blank(entry.get("train_data_file_key")):
        return "missing train_data_file_key"
    if not timeseries:
        return "missing label_column or task_type" if blank(entry.get("label_column")) or blank(entry.get("task_type")) else None
    if blank(entry.get("id_column")) or blank(entry.get("timestamp_column")):
        return "requires id_column and timestamp_column"
    return "requires target or label_column" if blank(entry.get("target")) and blank(entry.get("label_column")) else None


def chosen_presets(overrides: dict, config: dict) -> list[str]:
    """The presets of the entry's overrides, else of its configuration, each once."""
    given = next((x for x in (*map(overrides.get, PRESET_KEYS), config["presets"]) if x is not None), [])
    items = given if isinstance(given, list) else str(given).split(",")
    presets = list(dict.fromkeys(x for x in (str(item).strip() for item in items if item is not None) if x))
    unknown = [x for x in presets if x not in VALID_PRESETS]
    if unknown or not presets:
        raise Rejected(f"invalid preset(s): {', '.join(unknown)}" if unknown else "empty preset list")
    return presets


def planned_arguments(text: str, config: dict | None) -> tuple[str, list[tuple[str, str]]]:
    """An entry's kind of task, and its presets with the arguments of each; none for RAG tasks."""
    entry = manifest_entry(text)
    task = str(entry.get("task_type") or "").strip().lower()
    if task == "rag":
        return task, []
    kind = "timeseries" if task == "timeseries" else "tabular"
    problem = "no configuration" if config is None else entry_problem(entry, kind == "timeseries")
    if problem:
        raise Rejected(problem)
    overrides = entry_overrides(entry)
    arguments = {k: Number(config[k]) if isinstance(config[k], int) else config[k] for k in CONFIG_ARGUMENTS}
    arguments["train_data_file_key"] = entry["train_data_file_key"]
    if kind == "tabular":
        arguments |= {k: entry[k] for k in ("label_column", "task_type")}
    else:
        arguments["target"] = entry["label_column"] if blank(entry.get("target")) else entry["target"]
        arguments |= {k: entry[k] for k in ("id_column", "timestamp_column")}
        covariates, length = entry.get("known_covariates_names"), entry.get("prediction_length")
        if covariates and isinstance(covariates, list):
            arguments["known_covariates_names"] = covariates
        if not blank(length):
            try:
                arguments["prediction_length"] = int(float(length))
            except (TypeError, ValueError, OverflowError):
                raise Rejected("prediction_length is no number") from None
    more = {k: v for k, v in overrides.items() if k not in PRESET_KEYS}
    return kind, [(x, canonical_json(arguments | {"preset": x} | more)) for x in chosen_presets(overrides, config)]


def by_document(
    entries: DataFrame, settings: tuple[str, ...], describe: Callable[[str, dict | None], Iterable[tuple]], columns: str
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of manifest entries: document_no, entry (JSON text), config.

    ``describe`` gives the rows of one entry, without its number, from its text and these
    ``settings`` of its config; where it raises Rejected, the entry has a reject with the reason.
    """
    schema = T.StructType.fromDDL(f"document_no bigint, {columns}, reason string")
    kinds = {"bigint": pa.int64(), "string": pa.string()}

    def plan(batches):
        for batch in batches:
            rows = []
            for no, text, config in zip(*(x.to_pylist() for x in batch.columns)):
                try:
                    rows += [(no, *row, None) for row in describe(text, config)]
                except Rejected as why:
                    rows.append((no, *[None] * (len(schema) - 2), str(why)))
            found = [pa.array([r[i] for r in rows], kinds[x.dataType.simpleString()]) for i, x in enumerate(schema)]
            yield pa.RecordBatch.from_arrays(found, schema.names)

    config = F.when(F.col("config").isNotNull(), F.struct(*[F.col("config")[k].alias(k) for k in settings]))
    planned = entries.select("document_no", "entry", config.alias("config")).mapInArrow(plan, schema)
    return planned.filter("reason is null").drop("reason"), planned.filter("reason is not null").select("document_no", "reason")


def pipeline_arguments(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(arguments, rejects) of manifest entries: document_no, entry (JSON text), config.

    Arguments have one row per entry and preset; rejects give each unusable entry's reason.
    """

    def describe(text, config):
        kind, planned = planned_arguments(text, config)
        return [(preset, kind, arguments) for preset, arguments in planned]

    return by_document(entries, (*CONFIG_ARGUMENTS, "presets"), describe, "preset string, kind string, arguments string")


def setting_object(config: dict | None, name: str) -> dict:
    """A setting that holds a JSON object as text."""
    value = read_object((config or {}).get(name))
    if value is None:
        raise Rejected(f"{name} is no JSON object")
    return value


def run_fingerprint(arguments: str, entry: dict, config: dict, kind: str) -> str:
    """SHA-256 over everything that decides a run's result, as canonical JSON.

    Numbers are written by value, so neither layout nor key order nor the form of a number matters.
    """
    payload = {
        "pipeline": setting_object(config, f"{kind}_pipeline"),
        "pipeline_arguments": read_object(arguments),
        "dataset_manifest_entry": {k: v for k, v in entry.items() if not k.startswith("_")},
        **{x: setting_object(config, x) for x in RUN_SETTINGS},
    }
    try:
        return hashlib.sha256(canonical_json(payload, shortest_number).encode()).hexdigest()
    except ValueError as why:
        raise Rejected(str(why)) from None


def run_fingerprints(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fingerprints, rejects): the configuration fingerprint of every planned run, one per entry and preset.

    Entries without arguments are rejected as in ``pipeline_arguments``, the others where a part of
    their config that the fingerprint covers is no JSON object or a number exceeds 64-bit floats.
    """

    def describe(text, config):
        kind, planned = planned_arguments(text, config)
        return [(preset, run_fingerprint(arguments, manifest_entry(text), config, kind)) for preset, arguments in planned]

    settings = (*CONFIG_ARGUMENTS, "presets", "tabular_pipeline", "timeseries_pipeline", *RUN_SETTINGS)
    return by_document(entries, settings, describe, "preset string, experiment_fingerprint string")


def effective_settings(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(settings, rejects): the settings in force for each entry, as canonical JSON.

    An entry's overrides are laid over the orchestrator options that its runs inherit. Nested
    objects are merged at any depth; any other value, a list or null too, replaces the inherited one.
    """

    def describe(text, config):
        overlay = {"orchestrator_options": entry_overrides(manifest_entry(text))}
        return [(canonical_json(merged({x: setting_object(config, x) for x in RUN_SETTINGS}, overlay)),)]

    return by_document(entries, RUN_SETTINGS, describe, "settings string")
