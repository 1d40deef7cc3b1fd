import sys

from tallyhouse.cli import main

sys.exit(main())
