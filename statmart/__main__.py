"""CLI entry point for `python -m statmart`."""

from statmart.cli import main

raise SystemExit(main())
