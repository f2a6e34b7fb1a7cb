"""Entry point for `python -m fieldcast`."""

from fieldcast.cli import main

if __name__ == "__main__":
    main()
