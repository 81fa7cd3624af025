"""CLI entry point for ``python -m aislewise``, also usable as the ``spark-submit`` application file."""

from aislewise.cli import main

if __name__ == "__main__":
    main()
