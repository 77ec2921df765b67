import sys

from estately.cli import main

sys.exit(main())
