"""The loader's log messages.

The run-log analyses read these lines back, so the jobs and the analyses
share one definition.  The message texts are Czech, as the loader has
always written them: "řádků" = rows, "Chyba u" = error at, "Hotovo za" =
done in, "Selhalo po" = failed after, "Nelze převést na float" = cannot
convert to float, "v sloupci" = in column.
"""

from __future__ import annotations

import logging

LOADER_LOGGER = "ledger_sync"
LOG_FORMAT = "%(asctime)s - %(name)s - %(levelname)s - %(message)s"
LOG_DATE_FORMAT = "%Y-%m-%d %H:%M:%S"

START = "[{tenant}] START (backfill={backfill})"
ATTEMPT = "[{tenant}] {db} / {table} (mode={mode}, backfill={backfill}, days_back={days_back})"
LOADED = "[{tenant}] ✓ {db} / {table}: {rows} řádků ({mode})"
TABLE_ERROR = "[{tenant}] Chyba u {db}/{table}: {error}"
SUCCESS = "[{tenant}] ✓ Hotovo za {seconds:.1f}s"
FAILURE = "[{tenant}] ✗ Selhalo po {seconds:.1f}s: {error}"
CONVERSION_WARNING = "Nelze převést na float: {value} v sloupci {column}"


def loader_logger() -> logging.Logger:
    return logging.getLogger(LOADER_LOGGER)
