"""Entry point for ``python -m causebridge`` and spark-submit."""

from causebridge.cli import main

raise SystemExit(main())
