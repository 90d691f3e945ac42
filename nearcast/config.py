"""TOML job files that specify a job, its sources and sinks, and its settings.

Addresses and credentials are never hardcoded. They come from the job file, where `${NAME}` expands to
that environment variable. An output declared multiple times, e.g. `[[sink]]`, fans out to every sink.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from nearcast import batch
from nearcast.sources.console import Console
from nearcast.sources.jdbc import JdbcTable
from nearcast.sources.tables import NumberedTable, ParquetTable, VersionedTable
from nearcast.sources.tee import TeeSink
from nearcast.sources.text import TextFeed
from nearcast.sources.topics import FolderTopic, KafkaTopic, build_sasl_options
from nearcast.streaming import (
    advertising,
    notifications,
    pings,
    presence,
    replies,
    upserts,
)

JOBS = {
    job.__name__: job
    for job in (
        advertising.advertise,
        advertising.advertise_on_return,
        advertising.log_advertisements,
        notifications.notify,
        notifications.notify_everyone,
        notifications.notify_on_arrival,
        notifications.release_when_due,
        replies.match_replies,
        pings.decode,
        pings.deduplicate,
        pings.recover,
        pings.archive,
        presence.count_traffic,
        presence.alert_with_cooldown,
        presence.watch_geofences,
        presence.sessionize,
        upserts.track_subscriptions,
        upserts.track_catalog,
        upserts.track_positions,
        batch.snapshot,
        batch.preview_subscriptions,
        batch.publish_lines,
        batch.export_lines,
        batch.screen_ping_topic,
        batch.screen_campaign_topic,
        batch.backfill_matches,
        batch.sketch_reach,
        batch.build_profiles,
        batch.append_notifications,
        batch.catch_up,
        batch.merge_replies,
        batch.repair_feedback,
        batch.train_response_model,
        batch.score_notifications,
    )
}


def _kafka(
    servers: str,
    topic: str,
    options: Mapping | None = None,
    login: Mapping | None = None,
) -> KafkaTopic:
    return KafkaTopic(
        servers,
        topic,
        {**(build_sasl_options(**login) if login else {}), **(options or {})},
    )


def _numbered_parquet(path: str) -> NumberedTable:
    return NumberedTable(ParquetTable(path))


_ENDPOINT_FACTORIES = {
    "kafka": _kafka,
    "folder_topic": FolderTopic,
    "jdbc": JdbcTable,
    "parquet": ParquetTable,
    "numbered_parquet": _numbered_parquet,
    "versioned_parquet": VersionedTable,
    "text": TextFeed,
    "console": Console,
}


@dataclass(frozen=True)
class JobFile:
    """A parsed job file: the `job` function, the `[spark]` settings, and all other entries as job arguments."""

    job: Callable
    spark_settings: dict[str, str]
    arguments: dict[str, Any]

    @classmethod
    def parse(cls, text: str) -> "JobFile":
        config = _expand_env_vars(tomllib.loads(text))
        job = _get_registered(JOBS, config.pop("job", None), "job")
        settings = config.pop("spark", {})
        return cls(
            job,
            settings,
            {name: _resolve_argument(entry) for name, entry in config.items()},
        )


def _resolve_argument(entry):
    if isinstance(entry, list):
        return TeeSink(*[_build_endpoint(**sink_config) for sink_config in entry])
    return _build_endpoint(**entry) if isinstance(entry, dict) else entry


def _build_endpoint(kind: str | None = None, **kwargs):
    return _get_registered(_ENDPOINT_FACTORIES, kind, "kind")(**kwargs)


def _get_registered(
    registry: Mapping[str, Callable], name: str | None, config_key: str
) -> Callable:
    if name not in registry:
        raise ValueError(
            f"{config_key} must be one of {', '.join(registry)}; found {name!r}"
        )
    return registry[name]


def _expand_env_vars(entry):
    def get_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ValueError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    if isinstance(entry, dict):
        return {name: _expand_env_vars(value) for name, value in entry.items()}
    if isinstance(entry, list):
        return [_expand_env_vars(value) for value in entry]
    return (
        re.sub(r"\$\{(\w+)\}", get_env_var, entry) if isinstance(entry, str) else entry
    )
