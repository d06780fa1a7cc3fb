import sys

from featurelab.cli import main

sys.exit(main())
