"""Entry point for `python -m tallyloom` and for `spark-submit`."""

from tallyloom.cli import main

raise SystemExit(main())
