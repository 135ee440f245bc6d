"""Run ID generation and run logging around a job's transaction."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from tallyhouse.functions.dates import utc_now
from tallyhouse.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

# Dry runs on a branch use a fixed timestamp so that their outputs can be compared.
DRY_RUN_TIME = datetime(2026, 1, 1)

# Pre-commit hook that receives a job's staged tables and raises to abort the job.
CommitCheck = Callable[[Snapshot], None]


class ConcurrentRunError(RuntimeError):
    """Raised when another run of an exclusive job is in progress."""


class SimulatedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def fail_before_commit(staged: Snapshot) -> None:
    """Simulate a failure after all files are written but before the commit, for recovery drills."""
    raise SimulatedFailure(
        f"Recovery drill: stopped before committing {', '.join(sorted(staged.tables))}"
    )


def new_run_id() -> str:
    """Generate a unique run ID with a timestamp prefix so that IDs sort chronologically."""
    return f"{utc_now():%Y%m%d_%H%M%S%f}_{uuid.uuid4().hex[:8]}"


@dataclass(kw_only=True)
class Run:
    """Base run log record, which each job extends with its own counts."""

    run_id: str = field(default_factory=new_run_id)
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    status: str = "RUNNING"
    error_message: str | None = None

    def __str__(self) -> str:
        fields = {
            name: value
            for name, value in asdict(self).items()
            if value is not None and not name.endswith("_at")
        }
        return " ".join(f"{name}={value}" for name, value in fields.items())

    @property
    def failed(self) -> bool:
        """Whether the run failed, in which case it committed no data."""
        return self.status == "FAILED"


@dataclass(frozen=True)
class RunLogConfig:
    """Run log settings for a job. A ``lease`` makes runs exclusive; a killed run blocks others until it expires."""

    table: str
    success: str
    error_length: int
    lease: timedelta | None = None

    def failure(self, error: BaseException | str) -> dict[str, object]:
        """Return the run log fields that mark a run as failed."""
        message = str(error) or type(error).__name__
        return {
            "status": "FAILED",
            "finished_at": utc_now(),
            "error_message": message[: self.error_length],
        }

    def refuse[R: Run](
        self, store: Store, runs: Sequence[R], error: BaseException | str
    ) -> list[R]:
        """Log runs that could not start as FAILED and return the logged records."""
        failed_runs = [replace(run, **self.failure(error)) for run in runs]
        if failed_runs:
            with store.begin() as txn:
                txn.put_rows(
                    self.table,
                    failed_runs[0].run_id,
                    [asdict(run) for run in failed_runs],
                    final=True,
                )
        for run in failed_runs:
            log.error("%s", run)
        return failed_runs

    @contextmanager
    def transaction(
        self,
        store: Store,
        runs: Sequence[Run],
        check: CommitCheck | None = None,
        *,
        take_over: bool = False,
    ) -> Iterator[Transaction]:
        """Log ``runs`` as RUNNING and yield the transaction for their writes.

        The caller sets the runs' counts inside the block. The success status is committed atomically
        with the data. On error, no data is committed, the runs are logged as FAILED, and the error is re-raised.
        ``take_over`` force-acquires the lease from a killed run; if that run is still alive, it can no longer commit.
        """
        run_id = runs[0].run_id
        initial_rows = [asdict(run) for run in runs]
        try:
            with store.begin() as start_txn:
                self._acquire(start_txn, run_id, take_over)
                start_txn.put_rows(self.table, run_id, initial_rows)
            with store.begin() as job_txn:
                yield job_txn
                if check:
                    check(job_txn.staged())
                if self.lease and not self._is_held_by(store.snapshot(), run_id):
                    raise ConcurrentRunError(
                        "This run outlasted its lease or was given up, and another one has taken over"
                    )
                self._release(job_txn, run_id)
                for run in runs:
                    run.status, run.finished_at = self.success, utc_now()
                job_txn.put_rows(
                    self.table, run_id, [asdict(run) for run in runs], final=True
                )
        except BaseException as error:
            log.error("Run %s failed: %s", run_id, error)
            with store.begin() as failure_txn:
                self._release(failure_txn, run_id)
                failure_txn.put_rows(
                    self.table,
                    run_id,
                    [row | self.failure(error) for row in initial_rows],
                    final=True,
                )
            raise
        for run in runs:
            log.info("%s", run)

    @property
    def _lease_key(self) -> str:
        return f"{self.table}.lease"

    def _acquire(self, txn: Transaction, holder: str, take_over: bool) -> None:
        if not self.lease:
            return
        current_lease = txn.base.properties.get(self._lease_key)
        if (
            current_lease
            and not take_over
            and datetime.fromisoformat(current_lease["until"]) > utc_now()
        ):
            raise ConcurrentRunError(
                f"Run {current_lease['holder']} is still going; its lease lasts until {current_lease['until']}"
            )
        txn.set_property(
            self._lease_key,
            {"holder": holder, "until": (utc_now() + self.lease).isoformat()},
        )

    def _is_held_by(self, snapshot: Snapshot, holder: str) -> bool:
        current_lease = snapshot.properties.get(self._lease_key)
        return bool(current_lease) and current_lease["holder"] == holder

    def _release(self, txn: Transaction, holder: str) -> None:
        """Release the lease on commit. The commit is rejected if another run has since acquired the lease."""
        if self._is_held_by(txn.base, holder):
            txn.set_property(self._lease_key, None)
