"""Entry point for `python -m sshsift` and spark-submit."""

import sys

from sshsift import cli

if __name__ == "__main__":
    sys.exit(cli.main())
