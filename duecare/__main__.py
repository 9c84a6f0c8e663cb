"""Command-line entry point."""

from duecare.cli import main

if __name__ == "__main__":
    main()
