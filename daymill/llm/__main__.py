"""Entry point for ``python -m daymill.llm corpus <job> [arguments]``. Usage matches the library's main CLI."""

from daymill.cli import main
from daymill.llm import commands

if __name__ == "__main__":
    main(job_groups={"corpus": commands})
