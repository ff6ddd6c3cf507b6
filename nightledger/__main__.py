import sys

from nightledger.cli import main

sys.exit(main())
