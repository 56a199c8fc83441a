"""Where one deployment keeps its topics, lake, checkpoints and warehouse."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from vidlake.entities import Entity


@dataclass(frozen=True)
class Layout:
    """Folder layout below ``root`` plus the catalog database for published tables.

    ``root`` should be on storage every executor can reach (the cluster's shared
    file system); each entity gets its own topic, lake, checkpoint and table
    folders so that a stream's checkpoint and sink always move together.

    Topics are folders below ``root`` unless ``kafka_servers`` names a Kafka
    cluster.  A first load then starts at ``starting_offsets``, and messages that
    expired before they were read stop it only with ``fail_on_data_loss``.
    """

    root: str
    database: str
    kafka_servers: str | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False

    @property
    def topic_options(self) -> dict[str, str]:
        """Where messages are sent and read."""
        return {"kind": "kafka", "bootstrap_servers": self.kafka_servers} if self.kafka_servers else {"kind": "file"}

    @property
    def read_options(self) -> dict:
        return self.topic_options | {
            "starting_offsets": self.starting_offsets, "fail_on_data_loss": self.fail_on_data_loss}

    def topic(self, entity: Entity) -> str:
        return f"{self.root}/topics/{entity.topic}"

    def lake(self, entity: Entity) -> str:
        return f"{self.root}/lake/{entity.name}"

    def checkpoint(self, entity: Entity, purpose: str = "load") -> str:
        return f"{self.root}/checkpoints/{purpose}_{entity.name}"

    def warehouse(self, entity: Entity) -> str:
        return f"{self.root}/warehouse/{entity.table}"

    @property
    def database_location(self) -> str:
        """Folder of the catalog database itself, kept inside the layout."""
        return f"{self.root}/warehouse/_database/{self.database}.db"

    @property
    def published_log(self) -> str:
        """Versions of the lake's days that the catalog tables hold."""
        return f"{self.root}/warehouse/_published_days"

    @property
    def mart_log(self) -> str:
        """Versions of the published days that the reporting mart reflects."""
        return f"{self.root}/warehouse/_mart_days"

    @property
    def erasures(self) -> str:
        """Comments erased on request, as counts per load day."""
        return f"{self.root}/erasures"

    def rejects(self, entity: Entity) -> str:
        return f"{self.root}/rejects/{entity.name}"

    def manifest(self, name: str) -> str:
        return f"{self.root}/manifests/{name}"

    def staging(self, name: str) -> str:
        """A staging folder no earlier run has used."""
        return f"{self.root}/staging/{name}-{uuid.uuid4().hex[:12]}"
