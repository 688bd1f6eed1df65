from studylake.cli import main

raise SystemExit(main())
