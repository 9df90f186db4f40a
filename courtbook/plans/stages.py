"""Sequential execution of job stages, with retries and completion markers."""

import logging
import time
from collections.abc import Callable, Mapping

from courtbook.sources.files import Folder

log = logging.getLogger(__name__)


def run_stages(
    stages: Mapping[str, Callable[[], object]],
    checkpoint_dir: Folder,
    retries: int,
    retry_delay_seconds: float,
) -> None:
    """Run each stage not marked done in `checkpoint_dir`, aborting if one exhausts its retries.

    Stages must be idempotent: a run can stop after a stage ends but before its marker is written.
    """
    for name, stage in stages.items():
        marker = f"{name}.done"
        if checkpoint_dir.has(marker):
            log.info("stage %s is already done", name)
            continue
        for retries_left in range(retries, -1, -1):
            try:
                stage()
                break
            except Exception:
                if not retries_left:
                    raise
                log.warning(
                    "stage %s failed, %d more tries", name, retries_left, exc_info=True
                )
                time.sleep(retry_delay_seconds)
        checkpoint_dir.create_text(marker, "")
