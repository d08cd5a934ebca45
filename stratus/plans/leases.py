"""One writer at a time, without ever deleting another run's files.

The warehouse has numbered lease files.  A run may only take the number
after the highest one, and only once that lease has ended; creating a
file never overwrites one, so of two runs that try at once one fails.
While the run lives a thread keeps renewing the file's time.  A finished
run marks its lease as ended, and that of a killed run ends by itself
within minutes, so a restart needs no manual cleanup.  Before anything is
published the warehouse checks that its lease still holds.

The file system must create files exclusively, as HDFS does, and the
clocks of the machines that run refreshes must agree to well within ``ttl``.
"""

from __future__ import annotations

import datetime as dt
import threading
import time

from stratus.plans.warehouse import Warehouse

ENDED = 0  # modification time of a released lease


class WriterLease:
    def __init__(self, wh: Warehouse, run_id: str, ttl: dt.timedelta = dt.timedelta(minutes=3)):
        self.wh = wh
        self.run_id = run_id
        self.ttl = ttl.total_seconds()
        self.folder = wh._p(f"{wh.root}/_leases")
        self.number = None
        self.renewed = 0.0
        self._stop = threading.Event()

    def _path(self, number: int):
        return self.wh._p(f"{self.folder}/{number}")

    def _latest(self) -> tuple[int, float]:
        """Highest lease number and the time it was last renewed; (0, ENDED) before the first."""
        fs = self.wh._fs
        if not fs.exists(self.folder):
            fs.mkdirs(self.folder)
        return max(((int(s.getPath().getName()), s.getModificationTime() / 1000) for s in fs.listStatus(self.folder)),
                   default=(0, ENDED))

    def renew(self) -> None:
        now = time.time()
        self.wh._fs.setTimes(self._path(self.number), int(now * 1000), -1)
        self.renewed = now

    def _keep_renewing(self) -> None:
        while not self._stop.wait(self.ttl / 6):
            try:
                self.renew()
            except Exception:  # tried again soon; if it keeps failing, check() refuses to publish
                continue

    def check(self) -> None:
        """Raise unless this run still holds the warehouse."""
        if self._latest()[0] != self.number or time.time() - self.renewed > self.ttl / 2:
            raise RuntimeError(f"run {self.run_id} lost its writer lease; nothing was published")

    def __enter__(self):
        latest, renewed = self._latest()
        if time.time() - renewed < self.ttl:
            raise RuntimeError(f"another refresh holds the warehouse (lease {latest}); one writer at a time")
        try:
            self.wh._fs.create(self._path(latest + 1), False).close()
        except Exception as exc:
            raise RuntimeError(f"another refresh took lease {latest + 1} first; one writer at a time") from exc
        self.number = latest + 1
        self.renew()
        self._thread = threading.Thread(target=self._keep_renewing, daemon=True)
        self._thread.start()
        self.wh.lease = self
        return self

    def __exit__(self, *exc):
        self.wh.lease = None
        self._stop.set()
        self._thread.join()
        self.wh._fs.setTimes(self._path(self.number), ENDED, -1)
        return False
