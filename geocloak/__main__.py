from geocloak.cli import main

raise SystemExit(main())
