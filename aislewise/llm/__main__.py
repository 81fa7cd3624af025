"""CLI entry point. Run it with ``python -m aislewise.llm`` or as the ``spark-submit`` application file."""

from aislewise.llm.cli import main

if __name__ == "__main__":
    main()
