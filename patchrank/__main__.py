import sys

from patchrank.cli import main

sys.exit(main())
