"""Catalogue of the jobs by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import cdc, forecast, identity, identity_graph, messages, people, source_tables, temperature, topics, words
from tidewater.streaming import cdc as cdc_stream
from tidewater.streaming import devices as devices_stream
from tidewater.streaming import identity as identity_stream
from tidewater.streaming import messages as messages_stream
from tidewater.streaming import temperature as temperature_stream
from tidewater.streaming import topics as topics_stream
from tidewater.streaming import words as words_stream

Job = Callable[[SparkSession, str], DataFrame]


_MODULES = [temperature, forecast, words, identity, identity_graph, people, cdc, source_tables, messages, topics,
            temperature_stream, words_stream, identity_stream, devices_stream, cdc_stream, messages_stream, topics_stream]


def catalogue() -> dict[str, Job]:
    """Every job by name: the public functions of the job modules that need a session and a source folder."""
    return {name: f for module in _MODULES for name, f in vars(module).items()
            if isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_")
            and [p.name for p in signature(f).parameters.values() if p.default is p.empty] == ["spark", "source_dir"]}
