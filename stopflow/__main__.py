"""Command-line entry point."""

from stopflow.cli import main

if __name__ == "__main__":
    main()
