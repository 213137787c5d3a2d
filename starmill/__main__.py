from starmill.cli import main

raise SystemExit(main())
